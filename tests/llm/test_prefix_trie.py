"""The trie of conversation beginnings against one built from Python dictionaries."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tableworks.llm.prefix_trie import Minima, prefix_trie

_SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(own) - 1) * words
            leaves[path[:depth]] += path not in children
    found = []
    for path, own in members.items():
        ends = ",".join(str(key) for key in sorted(own) if len(conversations[key]) == len(path))
        found.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children.get(path, ())),
                      leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def _found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("shard_turns", [1, 9, 50_000])
def test_every_beginning_is_a_node(spark, shard_turns):
    """The turns are made up for the test: few different ones, so that beginnings are often shared."""
    rng = random.Random(shard_turns)
    said = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("", "a\tb\x0bc d"), ("us", "er")]
    conversations = {key * 7 - 50: rng.choices(said, (6, 3, 1, 1, 1), k=rng.choice([0, 1, 1, 2, 3, 6, 40])) for key in range(250)}
    conversations |= {5000 + key: [("user", "hello there")] * 3 for key in range(120)}
    turns = spark.createDataFrame(
        [(key, at, role, text, "x") for key, own in conversations.items() for at, (role, text) in enumerate(own)], _SCHEMA)
    ids = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    assert _found(prefix_trie(turns.repartition(5), ids, shard_turns)) == _trie(conversations)


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    turns = [(1, 3, "user", "last", None), (1, None, "user", "first", None), (1, 3, None, None, None), (None, 1, "user", "no id", None),
             (2, 0, "user", "first", None), (2, 1, "", "", None), (2, 1, "", "", None)]
    expected = _trie({1: [("user", "first"), ("", ""), ("user", "last")], 2: [("user", "first"), ("", ""), ("", "")]})
    assert _found(prefix_trie(spark.createDataFrame(turns, _SCHEMA))) == expected
    assert prefix_trie(spark.createDataFrame([], _SCHEMA)).count() == 0


def test_next_smaller_value_over_many_blocks():
    rng = np.random.default_rng(4)
    values = np.append(rng.integers(0, 10_000, 9000), -1).astype(np.int32)
    after = rng.integers(0, 9000, 500)
    most = values[after] // rng.integers(1, 200, 500)
    expected = [next(at for at in range(start + 1, len(values)) if values[at] <= limit)
                for start, limit in zip(after.tolist(), most.tolist(), strict=True)]
    assert Minima(values).next_at_most(after, most).tolist() == expected
