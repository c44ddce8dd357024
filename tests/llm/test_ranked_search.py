"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tableworks.llm.ranked_search import SearchRule, ranked_search

from .conftest import SCHEMA, sentence

_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text: str | None) -> list[str]:
    return [term.translate(_SMALL) for term in
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _ranked(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(key, Counter(_terms(text))) for key, text in docs if key is not None]
    docs_with_terms = sum(bool(own) for _, own in counts)
    all_terms = sum(own.total() for _, own in counts)
    held = Counter(term for _, own in counts for term in own)
    found = []
    for item_id, text in dict.fromkeys(items):
        scores = []
        for key, own in counts:
            norm = own and 10 + 90 * own.total() * docs_with_terms // all_terms
            score = sum(math.floor(1000 * math.log((2 * docs_with_terms + 2) / (2 * held[term] + 1)))
                        * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * norm))
                        for term in set(_terms(text)) if own[term])
            if score:
                scores.append((-score, key))
        found += [(item_id, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("rule", [SearchRule(), SearchRule(top=3, bucket=4, block_terms=40), SearchRule(top=1, bucket=1, focus=9)])
def test_best_documents_of_each_item(spark, odd_docs, odd_rows, rule):
    rng = random.Random(3)
    texts = [None, "", "?!", "w3", "unknown", "W1 w2, w3.", odd_rows[30][1], "same text in many rows", "É x a b"]
    texts += [sentence(rng, rng.randint(2, 40)) for _ in range(12)]
    items = [*enumerate(texts), (5, "W1 w2, w3."), (5, "lead one"), (99, odd_rows[40][1])]
    found = ranked_search(odd_docs, spark.createDataFrame(items, "item_id long, text string"), rule)
    expected = _ranked([row[:2] for row in odd_rows], items, rule.top)
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()), key=repr) == expected


def test_bounds_keep_every_best_document_among_many(spark):
    """Planted passages raise the score that others need, so that most documents are left out."""
    rng = random.Random(8)
    items = [(at, sentence(rng, 25, 3000)) for at in range(15)]
    texts = [sentence(rng, rng.randint(1, 120), 3000) for _ in range(1500)]
    texts += [f"{sentence(rng, rng.randint(1, 30))} {text}" for _, text in items for _ in range(12)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(at, text, None, None, 0, True, "") for at, text in enumerate(texts)], SCHEMA)
    found = ranked_search(docs.repartition(2), spark.createDataFrame(items, "item_id long, text string"), SearchRule(bucket=64))
    assert sorted(map(tuple, found.collect()), key=repr) == _ranked(list(enumerate(texts)), items, 10)


def test_nothing_to_search(spark, no_docs, odd_docs):
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert ranked_search(odd_docs, no_items).count() == 0
    assert ranked_search(no_docs, spark.createDataFrame([(1, "a b")], no_items.schema)).count() == 0
