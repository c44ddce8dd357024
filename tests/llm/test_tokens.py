"""Token ids, counts, packing and files against the tokenizer library."""

from __future__ import annotations

import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tableworks.llm import packing, token_counts, token_files
from tableworks.llm.corpus import tokenizer_path
from tableworks.llm.packing import Limits, Piece, pack_pieces
from tableworks.llm.token_ids import TextEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def ids_of(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_encoder_gives_the_librarys_ids(name, odd_rows, spark, small):
    texts = [row[1] for row in odd_rows]
    texts += [row.text for row in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    texts += ["a" + gap + "b" + gap + "c" + gap for gap in (" ", "  ", " \n", "\n ", " \n \n ", "\t ", "  ", " 　 ")]
    encoder = TextEncoder(tokenizer_path(name), most_parts=500)
    for text, ids in zip(texts, ids_of(name, texts), strict=True):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)[:80]


def test_counts_equal_the_librarys(odd_docs, odd_rows, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [row[1] for row in odd_rows]
    expected = Counter((row[0], len((row[1] or "").encode()), len(ids))
                       for row, ids in zip(odd_rows, ids_of("byte_bpe_50k.json", texts), strict=True))
    assert Counter(map(tuple, token_counts.count_tokens(odd_docs, path).collect())) == expected
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_packing_holds_every_id_once_and_pads_little(odd_docs, odd_rows, no_docs):
    limits = packing.Limits()
    pieces = packing.pack_documents(odd_docs, tokenizer_path("word_bpe_49k.json"), limits=limits).collect()
    expected = Counter((row[0], tuple([*ids, 1])) for row, ids in zip(
        odd_rows, ids_of("word_bpe_49k.json", [row[1] for row in odd_rows]), strict=True))
    by_key = {key for key, _ in expected}
    unique = {key: ids for key, ids in expected if sum(n for (k, _), n in expected.items() if k == key) == 1}
    parts = defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append(p)
    assert parts.keys() == by_key
    for key, ids in unique.items():
        found = sorted(parts[key], key=lambda p: p.start)
        assert b"".join(p.ids for p in found) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in found] == [sum(q.length for q in found[:i]) for i in range(len(found))]
        assert {p.doc_tokens for p in found} == {len(ids)}
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in expected.items())
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    for found in sequences.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == [sum(q.length for q in found[:i]) for i in range(len(found))]
        assert sum(p.length for p in found) <= limits.tokens and len(found) <= limits.segments
    whole = sum(p.length for p in pieces) / limits.tokens
    assert len(sequences) <= whole + 2 * 3  # at most a partly filled sequence or two per task
    assert packing.pack_documents(no_docs, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_pipeline_returns_the_packed_ids(spark):
    texts = ["some words to pack", "and a few more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in corpus_pipeline.pack(spark, docs, "").collect()}
    assert packed == {at: [*ids, 1] for at, ids in enumerate(ids_of("word_bpe_49k.json", texts))}


def test_packing_keeps_all_three_limits():
    rng = np.random.default_rng(3)
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=40, shortest_piece=3, window=16)
    examples = [packing.Piece(i, 0, bytes(4 * n), n, int(rng.integers(0, n + 1)))
                for i, n in enumerate(rng.integers(1, 250, 300).tolist())]
    sequences = list(packing.pack_pieces(iter(examples), limits))
    for found in sequences:
        assert found and len(found) <= 4
        assert sum(p.length for p in found) <= 100 and sum(p.loss for p in found) <= 40
    for example in examples:
        own = sorted((p for s in sequences for p in s if p.key == example.key), key=lambda p: p.start)
        assert sum(p.length for p in own) == example.length and sum(p.loss for p in own) == example.loss


def test_token_files_round_trip(spark, odd_docs, odd_rows, no_docs, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    files = token_files.write_tokens(odd_docs, f"file:{scratch}/tokens", path)
    back = token_files.read_tokens(files, f"file:{scratch}/tokens").collect()
    expected = Counter((row[0], zlib.crc32(np.array([*ids, 2], "<u4").tobytes())) for row, ids in zip(
        odd_rows, ids_of("byte_bpe_50k.json", [row[1] for row in odd_rows]), strict=True))
    assert Counter((row.doc_id, zlib.crc32(row.ids)) for row in back) == expected
    back.sort(key=lambda row: row.start)
    keys = [-1 if row.doc_id is None else row.doc_id for row in back]
    assert keys == sorted(keys)
    assert [row.start for row in back] == np.cumsum([0, *(len(row.ids) // 4 for row in back[:-1])]).tolist()

    one = files.orderBy("part").first()
    stored = token_files.TokenFile(f"file:{scratch}/tokens", one.path, token_files.read_dictionary(f"file:{scratch}/tokens"))
    entry = stored.index.to_pylist()[-1]
    assert len(stored.ids(entry["offset"], entry["n_bytes"])) == entry["n_tokens"]

    none = token_files.write_tokens(no_docs, f"file:{scratch}/none", path)
    assert token_files.read_tokens(none, f"file:{scratch}/none").count() == 0


def test_marks_left_by_lower_casing_belong_to_the_punctuation():
    encoder = TextEncoder(tokenizer_path("word_bpe_49k.json"))
    rng = random.Random(6)
    texts = ["BELEDİYESİ, 2020", "İ.", "a İ! İ", "é, é. x"]
    texts += [" ".join("".join(rng.choices("aİé́ßΣx", k=rng.randint(1, 5))) + rng.choice(["", ",", ").", "!"]) for _ in range(12))
              for _ in range(300)]
    for text in texts:
        assert encoder.encode(text) == encoder.by_library(text), text


def test_very_long_and_very_short_examples_fill_their_sequences():
    long = Piece(1, 0, bytes(4 * 10_000_000), 10_000_000, 0)
    start = time.perf_counter()
    assert sum(piece.length for sequence in pack_pieces(iter([long]), Limits()) for piece in sequence) == 10_000_000
    assert time.perf_counter() - start < 10
    short = (Piece(key, 0, bytes(24), 6, 0) for key in range(20_000))
    sequences = list(pack_pieces(short, Limits()))
    assert sum(map(len, sequences)) == 20_000 and len(sequences) <= 20_000 * 6 / 2048 * 1.05 + 1
