"""Documents with the odd rows that every operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, ids string"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" + rng.choice(["", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, repeated rows, white space and marks; two columns clash with results."""
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n \n", "one", "a  b   c \n \n d ", " lead", "trail  ", "tab\tand nbsp   x",
             "<|endoftext|> in \n <|endoftext|>text", "É́é ́x ΣΑΣ İ", "x" * 5000, "a b " * 3000,
             "😀 emoji😀 ​ zero", "\x1c \x85 \x0b odd", sentence(rng, 20_000)]
    texts += [sentence(rng, rng.randint(1, 400)) for _ in range(60)]
    texts += texts[20:30] + ["same text in many rows"] * 30
    found = [(i * 3, text, [None, "en", "de"][i % 3], [None, "big", "big", "small"][i % 4], 1, False, "x")
             for i, text in enumerate(texts)]
    return [*found, found[5], found[40], (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
