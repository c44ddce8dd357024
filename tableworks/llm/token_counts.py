"""Count the tokens of whole texts, merging only words that are not one token.

Before any text is read, every string of the vocabulary is encoded alone; those
that give exactly one token are known to be whole tokens. In a text, a word that is
among them counts as one. Only the other words go through the tokenizer's merges,
and each worker keeps their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableworks.llm.corpus import batches_of, read_documents, rows, tokenizer_path
from tableworks.llm.token_ids import Recent, split_parts, without_marks

_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """The strings of the vocabulary that, encoded alone, are a single token."""
    texts = [t for t in tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())],
                                               skip_special_tokens=True) if t and "�" not in t]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {text for text, found in zip(texts, encoded, strict=True) if len(found.ids) == 1}


class TokenCounter:
    """Token counts equal to the length of ``Tokenizer.encode(text).ids`` without special tokens."""

    def __init__(self, path: str, most_words: int = 500_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = {t[1:] for t in whole_tokens(self._tokenizer) if t[0] == " " and len(t) > 1}
        self._counts = Recent(self._part, most_words)
        self._marks = Recent(self._merged, most_words)

    def _merged(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> int:
        if part in self._whole:
            return 1
        word, marks = without_marks(part)
        return self._counts[word] + self._marks[marks] if marks else self._merged(" " + part)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(special in text for special in self._special):
            return self._merged(text)
        self._counts.trim()
        self._marks.trim()
        first, *rest = split_parts(text)
        return (self._merged(first) if first else 0) + sum(map(self._counts.__getitem__, rest))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens of its whole text.

    A null or empty text has no bytes and no tokens; null ids and repeated rows stay as
    they are; other columns are left out.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer)
        return batches_of(((key, len((text or "").encode()), counter.count(text))
                           for key, text in rows(batches)), _COUNTS)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        task, "doc_id long, n_bytes long, n_tokens long")


def corpus_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Token counts of all documents, and whether each exceeds the model's context."""
    counts = count_tokens(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
