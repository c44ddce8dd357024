"""Which beginnings conversations share, and how many words a store of prefixes would save.

All conversations together form a trie: each distinct sequence of first turns is a node. Sorted
by their turns, conversations are dealt into shards of bounded size, and each shard encodes
its part of the trie as balanced parentheses. There, the parenthesis that closes a node delimits its
subtree; the first one to fall below the node's depth is found through the minima of blocks.
Leaves are pairs of an opening and a closing parenthesis, counted by rank, and
differences of running totals give what a subtree saves.

Only the nodes along a shard's first and last conversation can continue in other shards. These
spines are merged afterwards; all other nodes are finished inside their shard. So a beginning that
most conversations share costs each shard a few rows, and no task sees all of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.llm.corpus import batches_of, rows, stored

#: Turns of a shard, unless its only conversation is longer.
_SHARD_TURNS = 50_000
#: Tasks that share the children of one node when these get their parent's name.
_SHARES = 32
_NOTHING = hashlib.sha256().hexdigest()


class Minima:
    """Finds the next value at or below a limit, by the minima of blocks, their minima and so on."""

    _SIZE = 64

    def __init__(self, values: np.ndarray):
        missing = -len(values) % self._SIZE
        self._blocks = np.pad(values, (0, missing), constant_values=np.iinfo(values.dtype).max).reshape(-1, self._SIZE)
        self._above = Minima(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None

    def next_at_most(self, after: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each place, the first later one whose value is at most the given limit. There must be one."""
        block, offset = np.divmod(after, self._SIZE)
        found = self._within(block, offset, most)
        later = np.flatnonzero(found < 0)
        if len(later) and self._above:
            blocks = self._above.next_at_most(block[later], most[later])
            found[later] = self._within(blocks, np.full(len(later), -1), most[later])
        return found

    def _within(self, block: np.ndarray, offset: np.ndarray, most: np.ndarray) -> np.ndarray:
        fits = (self._blocks[block] <= most[:, None]) & (np.arange(self._SIZE) > offset[:, None])
        return np.where(fits.any(axis=1), block * self._SIZE + fits.argmax(axis=1), -1)


def _smallest(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The smallest value of each range, none of them empty."""
    levels = [values]
    while (step := 1 << (len(levels) - 1)) * 2 <= len(values):
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    level = np.frexp(ends - starts)[1] - 1
    found = np.empty(len(starts), values.dtype)
    for at, minima in enumerate(levels):
        own = level == at
        found[own] = np.minimum(minima[starts[own]], minima[ends[own] - (1 << at)])
    return found


def _common(a: list[bytes], b: list[bytes]) -> int:
    return next((at for at, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _names(path: list[bytes]) -> list[bytes]:
    """A name for each beginning of a path that is the same in every shard."""
    names = [b""]
    for turn in path:
        names.append(hashlib.sha256(names[-1] + turn).digest())
    return names


class Shard:
    """The trie of some conversations that follow each other in sorted order, in parentheses."""

    def __init__(self, conversations: list[tuple[int, list[bytes], list[int]]]):
        self.ids = np.array([key for key, _, _ in conversations], np.int64)
        opened, parents, words, ends = bytearray(b"\1"), [-1], [0], []
        spine, last = [0], []  # the nodes that are open, and the turns they stand for
        for _, path, counts in conversations:
            common = _common(last, path)
            opened += b"\0" * (len(last) - common) + b"\1" * (len(path) - common)
            del spine[common + 1:]
            for at in range(common, len(path)):
                parents.append(spine[-1])
                spine.append(len(parents) - 1)
                words.append(counts[at])
            ends.append(spine[-1])
            last = path
        opened += b"\0" * len(spine)
        self._opened = np.frombuffer(bytes(opened), np.int8)
        self.parents, self._words, self._ends = np.array(parents), np.array(words, np.int64), np.array(ends)
        first = conversations[0][1]
        #: Nodes that may continue in other shards, with their names.
        self.shared = dict(zip(range(len(first) + 1), _names(first), strict=True)) | dict(
            zip(spine, _names(last), strict=True))
        self._measure()

    def _measure(self) -> None:
        excess = np.cumsum(2 * self._opened - 1, dtype=np.int32)
        at = np.flatnonzero(self._opened)  # where each node opens, in order
        close = Minima(excess).next_at_most(at, excess[at] - 1)
        nodes = np.arange(len(at))
        beyond = nodes + (close - at + 1) // 2  # the first node after the subtree
        self.depths = excess[at] - 1
        self.runs = np.searchsorted(self._ends, nodes), np.searchsorted(self._ends, nodes, "right")
        members = self.runs[0], np.searchsorted(self._ends, beyond)
        self.n_convs = members[1] - members[0]
        self.smallest = _smallest(self.ids, *members)
        self.n_children = np.bincount(self.parents[1:], minlength=len(at))
        leaves = np.cumsum((self._opened[:-1] == 1) & (self._opened[1:] == 0))
        self.n_leaves = leaves[close - 1] - np.where(at > 0, leaves[at - 1], 0)
        saved = np.concatenate(([0], np.cumsum((self.n_convs - 1) * self._words)))
        self.saved = saved[beyond] - saved[nodes]

    def rows(self) -> Iterator[tuple]:
        """One row per node. Of shared ones, only what their finished children bring, and their own members."""
        shared = np.zeros(len(self.parents), bool)
        shared[list(self.shared)] = True
        apart = np.flatnonzero(~shared)
        hanging = apart[shared[self.parents[apart]]]
        brought = np.zeros((3, len(shared)), np.int64)
        for total, own in zip(brought, (np.ones_like(self.saved), self.n_leaves, self.saved), strict=True):
            np.add.at(total, self.parents[hanging], own[hanging])
        measures = np.where(shared, brought, [self.n_children, self.n_leaves, self.saved]).T.tolist()
        smallest, parents = self.smallest.tolist(), self.parents.tolist()
        for node, (depth, n_convs, start, end) in enumerate(
                zip(self.depths.tolist(), self.n_convs.tolist(), *(run.tolist() for run in self.runs), strict=True)):
            ends = ",".join(map(str, self.ids[start:end].tolist()))
            name, above = self.shared.get(node), self.shared.get(parents[node])
            yield (smallest[node], depth, None if above is not None or not depth else smallest[parents[node]], n_convs,
                   *measures[node], hashlib.sha256(ends.encode()).hexdigest() if name is None else None,
                   name, above, int(self._words[node]), ends if name is not None and ends else None,
                   int(self.ids[start]) if name is not None and ends else None)


_NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("name", pa.binary()), ("above", pa.binary()), ("words", pa.int64()), ("ends", pa.string()), ("first_end", pa.int64()),
])
_NODES_DDL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
              "saved_tokens long, ends_sha256 string, name binary, above binary, words long, ends string, first_end long")


def _shards(conversations: Iterator[tuple], most_turns: int) -> Iterator[Shard]:
    held, turns = [], 0
    for conversation in conversations:
        size = len(conversation[1]) + 1
        if held and turns + size > most_turns:
            yield Shard(held)
            held, turns = [], 0
        held.append(conversation)
        turns += size
    if held:
        yield Shard(held)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: conv_id, a digest of each turn, and the words in its text."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    each = turns.select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"), words.alias("words")).alias("told"))
    if conversations is not None:
        each = each.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    return (each.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
            .select("conv_id", F.col("told.digest").alias("path"), F.col("told.words").alias("words")))


def _digests_of_ends(shared: DataFrame) -> DataFrame:
    """Digest of the ids that end at each shared node, read in order and never held together."""
    schema = pa.schema([("name", pa.binary()), ("ends_sha256", pa.string())])

    def digests(parts: Iterator[tuple]) -> Iterator[tuple]:
        current, digest = None, hashlib.sha256()
        for name, ends, _ in parts:
            if name == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield current, digest.hexdigest()
                current, digest = name, hashlib.sha256()
            digest.update(ends.encode())
        if current is not None:
            yield current, digest.hexdigest()

    ends = shared.where("ends is not null").select("name", "ends", "first_end")
    return ends.repartition("name").sortWithinPartitions("name", "first_end").mapInArrow(
        lambda batches: batches_of(digests(rows(batches)), schema), "name binary, ends_sha256 string")


def _with_subtrees(nodes: DataFrame) -> DataFrame:
    """Add to each node's leaves and savings those of all nodes below it.

    A node first takes what its children have, then what the nodes two levels below have gathered by
    then, then four, and so on; the number of rounds is the logarithm of the depth.
    """
    nodes = stored(nodes.withColumn("far", F.col("above")), "trie-spines")
    while not nodes.where("far is not null").isEmpty():
        below = nodes.where("far is not null").groupBy(F.col("far").alias("name")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        beyond = nodes.select(F.col("name").alias("far"), F.col("far").alias("farther"))
        nodes = stored(nodes.join(below, "name", "left").join(beyond, "far", "left").select(
            *(name for name in nodes.columns if name not in ("n_leaves", "saved_tokens", "far")),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            F.col("farther").alias("far")), "trie-spines")
    return nodes.drop("far")


def _merged(shared: DataFrame) -> DataFrame:
    """One row per node that lies on a shard's edge, with what all shards know about it."""
    merged = shared.groupBy("name").agg(
        F.first("above").alias("above"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.first("words").alias("words"))
    merged = stored(merged, "merged-spines")
    children = merged.groupBy(F.col("above").alias("name")).agg(F.count(F.lit(1)).alias("more"))
    whole = merged.join(children, "name", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    return _with_subtrees(whole.select(
        "name", "above", "depth", "conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = _SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns count in ascending order, a null turn first and
    equal ones by role; a null role or text counts as empty. ``conversations`` may name further conv_ids, so that
    conversations without turns count too. A node is identified by the smallest conv_id of its members, the
    conversations that begin with it, and its ``depth`` in turns. It has its parent's conv_id, the number of its
    members, its children and the leaves below it, the words that storing each shared turn
    once would save in its subtree, and a digest of the ids of members that end there. Rows without a
    conv_id are left out; repeated rows are repeated turns; no rows give no nodes; other columns are ignored. The
    digests of one conversation's turns, 32 bytes each, are held in one row.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((row for shard in _shards(rows(batches), shard_turns) for row in shard.rows()), _NODES, 1 << 13)

    paths = stored(_paths(turns, conversations), "conversation-paths")
    ranged = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = stored(ranged.mapInArrow(task, _NODES_DDL), "trie-nodes")

    shared = found.where("name is not null")
    merged = stored(_merged(shared).join(_digests_of_ends(shared), "name", "left"), "trie-spines").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING)))
    nodes = found.where("name is null").select(*merged.columns, "parent_conv_id").unionByName(
        merged, allowMissingColumns=True)
    parents = merged.select(F.col("name").alias("above"), F.col("conv_id").alias("named"),
                            F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))).alias("share"))
    return (nodes.withColumn("share", F.pmod(F.hash("conv_id"), F.lit(_SHARES))).join(parents, ["above", "share"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
