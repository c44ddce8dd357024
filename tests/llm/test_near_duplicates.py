"""Near-duplicate classes against all pairs."""

from __future__ import annotations

import random

import pytest

from tableworks.llm import near_duplicates as nd


def shingles(text: str | None, size: int) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[at:] for at in range(size)), strict=False))


def classes(docs: list[tuple[int, str | None]], size: int) -> dict[int, int]:
    sets = [(key, shingles(text, size)) for key, text in sorted(docs)]
    root = {key: key for key, _ in docs}

    def find(key: int) -> int:
        while root[key] != key:
            key = root[key]
        return key

    for i, (a, sa) in enumerate(sets):
        for b, sb in sets[:i]:
            if sa and sb and 100 * len(sa & sb) >= 80 * len(sa | sb) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {key: find(key) for key in root}


@pytest.mark.parametrize("size", [2, 5])
def test_classes_equal_those_of_all_pairs(spark, size):
    rng = random.Random(size)
    texts: list[str | None] = [None, "", " \n", "Word", "word", "two words", "Two WORDS", "É a", "é a"]
    for length in (6, 40, 150):
        for _ in range(12):
            base = [f"w{rng.randint(0, 3000)}" for _ in range(length)]
            for _ in range(rng.randint(1, 12)):  # chains of copies, each changed a little more
                if rng.random() < 0.5:
                    base = list(base)
                    base[rng.randrange(length)] = f"n{rng.randint(0, 3000)}"
                texts.append(" ".join(base))
    rng.shuffle(texts)
    docs = [(7 * i, text) for i, text in enumerate(texts)]
    found = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), nd.NearDuplicateRule(words=size))
    expected = classes(docs, size)
    rows = {row.doc_id: row for row in found.collect()}
    assert {key: row.component_id for key, row in rows.items()} == expected
    assert {key: row.n_shingles for key, row in rows.items()} == {k: len(shingles(t, size)) for k, t in docs}
    assert all(row.kept == (key == row.component_id) for key, row in rows.items())


def test_far_members_of_a_large_group_keep_their_links(spark):
    """Copies of one text whose edits come from few choices, so some are linked with each other only."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    edits = [(place, f"n{place}") for place in range(0, 120, 4)]
    texts = [" ".join(base)]
    for _ in range(250):
        copy = list(base)
        for place, word in rng.sample(edits, rng.randint(1, 18)):
            copy[place] = word
        texts.append(" ".join(copy))
    docs = list(enumerate(texts))
    expected = classes(docs, 2)
    hub, sets = shingles(texts[0], 2), [shingles(text, 2) for text in texts]
    assert any(expected[key] == 0 and 100 * len(own & hub) < 80 * len(own | hub) for key, own in enumerate(sets))
    assert len(set(expected.values())) > 1
    found = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), nd.NearDuplicateRule(words=2))
    assert {row.doc_id: row.component_id for row in found.collect()} == expected


def test_odd_rows(odd_docs, no_docs):
    found = nd.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(row.component_id is None and row.kept for row in found if row.doc_id is None)
    kept = nd.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [row.text for row in kept.collect()]
    assert texts.count("same text in many rows") == 1 and texts.count("no id") == 1
    assert nd.near_duplicates(no_docs).count() == 0 and nd.drop_near_duplicates(no_docs).count() == 0
