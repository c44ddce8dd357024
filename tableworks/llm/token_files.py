"""Store the token ids of documents in compact files that give each document by itself.

A folder holds one dictionary for the zstandard compressor, trained on a sample of the
serialized ids, and files of consecutive documents. Short documents compress badly
alone, but well with a shared dictionary. A file is:

* the magic bytes ``TOKENS01`` and the SHA-256 of the dictionary;
* one zstandard frame per document, holding its ids as little-endian integers;
* an index as an Arrow stream: doc_id, offset, n_bytes and n_tokens of each frame;
* the index's offset, as 8 little-endian bytes.

So one document is read with its index row and one frame. Tasks write files under names
that they choose anew on each attempt, and only files named in the returned list count:
what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.llm.corpus import batches_of, read_documents, rows, stored, tokenizer_path
from tableworks.llm.token_ids import TextEncoder, shared_encoder
from tableworks.session import run_folder

MAGIC = b"TOKENS01"
_DICTIONARY = "dictionary.zstd"
_INDEX = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])
_FILES = pa.schema([("path", pa.string()), ("part", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


@dataclass(frozen=True)
class TokenFormat:
    """How ids are stored, and how much text the dictionary is trained on."""

    end_id: int = 2
    id_bytes: int = 2
    level: int = 3
    dictionary_bytes: int = 64 << 10
    sample_documents: int = 2000
    #: Ids taken from each sampled document.
    sample_ids: int = 4096


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def train_dictionary(docs: DataFrame, tokenizer: str, form: TokenFormat) -> bytes:
    """A dictionary from a sample of documents whose size doesn't depend on the corpus.

    Hashes choose about twice the documents needed, so that tasks don't each send a whole sample. Of long
    texts, the ids come from a place that differs from text to text.
    """
    share = min(1.0, 2 * form.sample_documents / max(1, docs.count()))
    order, longest = F.xxhash64("doc_id"), 8 * form.sample_ids
    start = F.pmod(order, F.greatest(F.length("text") - longest, F.lit(0)) + 1).cast("int") + 1
    sample = (docs.where((order <= min(int((2 * share - 1) * 2 ** 63), 2 ** 63 - 1)) & (F.length("text") > 0))
              .select(order.alias("order"), F.substring("text", start, F.lit(longest)).alias("text"))
              .orderBy("order").limit(form.sample_documents))
    encoder = TextEncoder(tokenizer, form.id_bytes)
    samples = [encoder.encode(row.text)[:form.sample_ids * form.id_bytes] for row in sample.toLocalIterator()]
    try:
        return zstandard.train_dictionary(form.dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples: their ids serve as a plain dictionary
        return (b"".join(samples) or bytes(8))[-form.dictionary_bytes:]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, form: TokenFormat = TokenFormat(),
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents in ascending order of their ids; return the list of files.

    Each document ends with ``end_id``; a null or empty text is that id alone. Documents
    without an id come first; rows that repeat an id are stored each. Other columns are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    system, root = _file_system(folder)
    system.create_dir(root, recursive=True)
    dictionary = train_dictionary(docs, tokenizer, form)
    with system.open_output_stream(f"{root}/{_DICTIONARY}") as out:
        out.write(dictionary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found = rows(batches)
        first = next(found, None)
        if first is None:
            return
        encoder, end = shared_encoder(tokenizer, form.id_bytes), form.end_id.to_bytes(form.id_bytes, "little")
        compressor = zstandard.ZstdCompressor(form.level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part = TaskContext.get().partitionId()
        own, base = _file_system(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tokens"
        index: list[tuple] = []
        offset, total = len(MAGIC) + 32, 0
        with own.open_output_stream(f"{base}/{name}", buffer_size=1 << 20) as out:
            out.write(MAGIC + hashlib.sha256(dictionary).digest())
            for key, text in _chained(first, found):
                ids = encoder.encode(text) + end
                frame = compressor.compress(ids)
                out.write(frame)
                index.append((key, offset, len(frame), len(ids) // form.id_bytes))
                offset += len(frame)
                total += len(ids) // form.id_bytes
            with pa.ipc.new_stream(out, _INDEX) as stream:
                for batch in batches_of(iter(index), _INDEX, 1 << 16):
                    stream.write_batch(batch)
            out.write(offset.to_bytes(8, "little"))
        yield from batches_of(iter([(name, part, len(index), total)]), _FILES)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(task, "path string, part int, n_docs long, n_tokens long"), "token-file-list")


def _chained(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


class TokenFile:
    """One file of a token folder: its index, and the ids of single documents."""

    def __init__(self, folder: str, name: str, dictionary: bytes, form: TokenFormat = TokenFormat()):
        system, root = _file_system(folder)
        self._file = system.open_input_file(f"{root}/{name}")
        if self._file.read_at(len(MAGIC) + 32, 0) != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is no token file of this dictionary")
        size = self._file.size()
        at = int.from_bytes(self._file.read_at(8, size - 8), "little")
        self.index = pa.ipc.open_stream(io.BytesIO(self._file.read_at(size - 8 - at, at))).read_all()
        self._frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        self._type = np.dtype(f"<u{form.id_bytes}")

    def ids(self, offset: int, n_bytes: int) -> np.ndarray:
        """The ids of the document whose frame lies there."""
        return np.frombuffer(self._frames.decompress(self._file.read_at(n_bytes, offset)), self._type)

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in self.index.to_batches():
            for key, offset, n_bytes, _ in rows(iter([batch])):
                yield key, self.ids(offset, n_bytes)


def read_dictionary(folder: str) -> bytes:
    system, root = _file_system(folder)
    with system.open_input_stream(f"{root}/{_DICTIONARY}") as found:
        return found.read()


def read_tokens(files: DataFrame, folder: str, form: TokenFormat = TokenFormat()) -> DataFrame:
    """Read documents back: doc_id, start (ids in all documents before) and ids as 32-bit integers.

    ``files`` is the list that the writer returned. Each task reads one file.
    """
    dictionary = read_dictionary(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so the list is as short as the number of tasks that wrote it.
    numbered = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"),
                            (F.row_number().over(Window.orderBy("part")) - 1).alias("id"))
    count = max(1, files.count())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            for name, start in rows(batches):
                for key, ids in TokenFile(folder, name, dictionary, form).documents():
                    yield key, start, ids.astype("<u4").tobytes()
                    start += len(ids)

        return batches_of(documents(), _DOCUMENTS)

    one_each = files.sparkSession.range(0, count, 1, count).join(F.broadcast(numbered), "id")
    return one_each.select("path", "start").mapInArrow(task, "doc_id long, start long, ids binary")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents of a folder as token files, read them back and give a checksum of each."""
    target = run_folder(spark, "token-files")
    files = write_tokens(read_documents(spark, folder), target, tokenizer_path("byte_bpe_50k.json"))
    return read_tokens(files, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
