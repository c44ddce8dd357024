"""SimHash classes against comparing every fingerprint with every other."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tableworks.llm.components import connected_components
from tableworks.llm.simhash import close_pairs, simhash_classes

_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_SMALL))
    shingles = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _classes(fingerprints: list[int], radius: int) -> list[int]:
    """For each fingerprint, the first place that links of at most ``radius`` bits reach."""
    found = list(range(len(fingerprints)))
    for at, own in enumerate(fingerprints):
        for other in range(at):
            if (own ^ fingerprints[other]).bit_count() <= radius and found[at] != found[other]:
                low, high = sorted((found[at], found[other]))
                found = [low if name == high else name for name in found]
    return found


def test_every_document_gets_its_fingerprint_and_class(spark, odd_docs, odd_rows):
    known = sorted((row[0], row[1]) for row in odd_rows if row[0] is not None)
    prints = [_fingerprint(text) for _, text in known]
    expected = sorted((key, f"{own:016x}", known[first][0])
                      for (key, _), own, first in zip(known, prints, _classes(prints, 2), strict=True))
    found = [tuple(row) for row in simhash_classes(odd_docs).collect()]
    assert sorted(row for row in found if row[0] is not None) == expected
    assert sorted(row[1:] for row in found if row[0] is None) == sorted(
        (f"{_fingerprint(row[1]):016x}", None) for row in odd_rows if row[0] is None)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_chains_of_close_fingerprints_are_connected(spark, radius):
    rng = random.Random(radius)
    prints = []
    for _ in range(12):
        last = rng.getrandbits(64)
        for _ in range(8):
            prints.append(last)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                last ^= 1 << bit
    prints = sorted(set(prints))
    signed = [own - (1 << 64) if own >> 63 else own for own in prints]
    pairs = close_pairs(spark.createDataFrame([(own,) for own in signed], "bits long"), radius)
    names = {row.node: row.component for row in connected_components(pairs).collect()}
    expected = _classes(prints, radius)
    groups: dict[int, set] = {}
    for own, first in zip(signed, expected, strict=True):
        groups.setdefault(first, set()).add(names.get(own, own))
    assert all(len(group) == 1 for group in groups.values())
    assert len({min(group) for group in groups.values()}) == len(groups)


def test_no_documents(no_docs):
    assert simhash_classes(no_docs).count() == 0
