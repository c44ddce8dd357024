"""Find near-duplicate documents by b-bit MinHash and confirm them on their full sets.

1. Each text becomes the set of its word shingles. Texts with equal sets count as one
   from here on. A set has one minimum per hash function; the functions form bands.
2. Sets that agree in a whole band are candidates. Of every minimum only the low bits
   are kept, packed into a few integers. Comparing these by bit counts, corrected for
   bits that agree by chance, estimates the similarity and drops unlikely candidates.
3. Candidates that remain are confirmed on the full sets of both texts.

A band's group isn't paired with itself. First, each member is compared with the hub of
its group, the member that shares most bands with others. That joins a large group of
copies by one link per member. Links between the components that remain are found from how members
differ from their hub (see ``_by_differences``). So the components are those of all
links, though pairs inside a component are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.components import connected_components
from tableworks.llm.corpus import batches_of, read_documents, rows, stored
from tableworks.llm.token_ids import Recent

#: Odd multiplier that mixes the hashes of a shingle's words.
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Hashes computed at a time, to bound a long text's memory.
_AT_ONCE = 1 << 15
_BITS = 2
_LANES = 64 // _BITS


@dataclass(frozen=True)
class NearDuplicateRule:
    """Which texts count as near duplicates, and how hard the search looks for them.

    With 44 bands of 6 minima, two texts at a similarity of 0.8 share no band with a
    probability of 2 in a million. The estimate's standard error at 0.8 is 0.03, so
    ``slack`` loses a true link as rarely.
    """

    words: int = 5
    percent: int = 80
    bands: int = 44
    band_size: int = 6
    slack: float = 0.15
    seed: int = 7


class ShingleSets:
    """Turns texts into sorted arrays of 64-bit shingle hashes."""

    def __init__(self, words: int, most_words: int = 500_000):
        self._words = words
        self._hashes = Recent(xxhash.xxh3_64_intdigest, most_words)

    def of(self, text: str | None) -> np.ndarray:
        """Distinct shingles; a text with fewer words is one shingle, one without words none."""
        words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
        if not words:
            return np.zeros(0, np.uint64)
        self._hashes.trim()
        hashes = np.fromiter(map(self._hashes.__getitem__, words), np.uint64, len(words))
        size = min(self._words, len(words))
        count = len(words) - size + 1
        mixed = np.full(count, np.uint64(size))
        for at in range(size):
            mixed = (mixed ^ hashes[at:at + count]) * _MIX
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


class MinHasher:
    """Band keys and packed low bits of a set's minima."""

    def __init__(self, rule: NearDuplicateRule):
        self._rule = rule
        self._count = rule.bands * rule.band_size
        random = np.random.default_rng(rule.seed)
        self._factors = random.integers(1, 1 << 63, self._count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._added = random.integers(0, 1 << 63, self._count, dtype=np.uint64)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        parts = []
        step = max(1, _AT_ONCE // len(shingles))
        for at in range(0, self._count, step):
            hashed = shingles[None, :] * self._factors[at:at + step, None]
            hashed += self._added[at:at + step, None]
            parts.append(hashed.min(axis=1))
        return np.concatenate(parts)

    def bands(self, minima: np.ndarray) -> list[int]:
        rows_of = minima.reshape(self._rule.bands, self._rule.band_size)
        key = np.arange(1, self._rule.bands + 1, dtype=np.uint64) * _MIX
        for at in range(self._rule.band_size):
            key = (key ^ rows_of[:, at]) * _MIX
            key ^= key >> np.uint64(29)
        return key.view(np.int64)

    def packed(self, minima: np.ndarray) -> np.ndarray:
        """Low bits of the minima, as many to an integer as it holds."""
        low = (minima >> np.uint64(40)) & np.uint64((1 << _BITS) - 1)
        low = np.pad(low, (0, -len(low) % _LANES)).reshape(-1, _LANES)
        shifts = np.arange(_LANES, dtype=np.uint64) * np.uint64(_BITS)
        return np.bitwise_or.reduce(low << shifts, axis=1).view(np.int64)


_SKETCHES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                       ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])


def sketch(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Per row of (doc_id, text): size and key of its shingle set, band keys and packed bits."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, hasher = ShingleSets(rule.words), MinHasher(rule)

        def one(key: int | None, text: str | None) -> tuple:
            shingles = sets.of(text)
            if not len(shingles):
                return key, 0, None, None, None
            minima = hasher.minima(shingles)
            return (key, len(shingles), _set_key(shingles),
                    hasher.bands(minima), hasher.packed(minima))

        return batches_of((one(*row) for row in rows(batches)), _SKETCHES)

    return docs.mapInArrow(task, "doc_id long, n_shingles long, set_key binary, "
                                 "bands array<long>, bits array<long>")


def _estimate(a: str, b: str, rule: NearDuplicateRule) -> Column:
    """Similarity from packed bits: the share of equal lanes, less those equal by chance."""
    count = rule.bands * rule.band_size
    lowest = F.lit(0x5555555555555555)
    different = reduce(Column.__add__, (
        F.bit_count((x := F.col(a)[i].bitwiseXOR(F.col(b)[i])).bitwiseOR(F.shiftrightunsigned(x, 1))
                    .bitwiseAND(lowest)) for i in range(-(-count // _LANES))))
    chance = 1 / (1 << _BITS)
    return (1 - different / count - chance) / (1 - chance)


def _sets(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """The full shingle set of each node's text."""
    schema = pa.schema([("node", pa.binary()), ("shingles", pa.list_(pa.int64()))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(rule.words)
        found = ((node, sets.of(text)) for node, text in rows(batches))
        # Another row with the same id may have another text.
        return batches_of(((node, own.view(np.int64)) for node, own in found if _set_key(own) == node), schema, 128)

    return docs.mapInArrow(task, "node binary, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are similar enough."""
    both = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return both.where(100 * F.col("shared") >= rule.percent * union).select("a", "b")


def _by_hubs(keys: DataFrame, nodes: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Likely pairs of a node and a hub of one of its groups."""
    pairs = keys.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    bits = nodes.select("node", "bits")
    return (pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
            .where(_estimate("bits_a", "bits_b", rule) >= rule.percent / 100 - rule.slack).select("a", "b"))


def _differences(keys: DataFrame, names: DataFrame, sets: DataFrame) -> DataFrame:
    """How members differ from their hub, for hubs with members of several components.

    ``differing`` has the shingles that only one of member and hub holds.
    """
    members = keys.where("node <> hub").select("hub", "node").distinct().join(names, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    mixed = members.groupBy("hub").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return (members.join(mixed.select("hub"), "hub").join(sets, "node").join(sets.toDF("hub", "of_hub"), "hub")
            .select("hub", "node", "component", F.size("shingles").alias("size"), F.size("of_hub").alias("hub_size"),
                    F.concat(F.array_except("shingles", "of_hub"), F.array_except("of_hub", "shingles"))
                    .alias("differing")))


def _by_differences(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """All links between members of a hub that belong to different components.

    Let d be the number of shingles in which a member differs from the hub, s the size of its
    set, and c the number of differing shingles that two members have in common. The two differ from each
    other in d1 + d2 - 2c shingles, and are linked if (100 + percent) times that is at most
    (100 - percent) * (s1 + s2). One of them, the far one, isn't linked with the hub, or they would
    be in one component. This gives each member a least c for any link, at least 1 and about d / 2 for the
    partner of a far one. So a link shows among the rarest differing shingles of both, all but the
    last c - 1, and only members that meet there are compared, on all differing shingles.
    """
    apart, alike = 100 + rule.percent, 100 - rule.percent
    each = members.select("hub", "node", "component", "size", "hub_size", F.size("differing").alias("d"),
                          F.explode("differing").alias("shingle"))
    # Shingles of one component only can't be common to two; they count as the rarest.
    common = each.groupBy("hub", "shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    met = (each.join(common.select("hub", "shingle", "n"), ["hub", "shingle"])
           .groupBy("hub", "node", "component", "size", "hub_size", "d")
           .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
           .withColumn("common", F.col("common.shingle"))
           .withColumn("excess", apart * F.col("d") - alike * F.col("size")))
    met = stored(met, "common-differences")
    hub_excess = alike * F.col("hub_size")

    def side(least: Column, name: str) -> DataFrame:
        rarest = F.slice("common", 1, F.greatest(F.size("common") - least.cast("int") + 1, F.lit(0)))
        return met.select("hub", F.explode(rarest).alias("shingle"), *(
            F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "common", "excess", "hub_size")))

    far = side(F.ceil((F.col("excess") - hub_excess) / (2 * apart)), "a").where("excess_a > %d * hub_size_a" % alike)
    other = side(F.floor((F.col("excess") + hub_excess) / (2 * apart)) + 1, "b")
    linked = F.col("excess_a") + F.col("excess_b") <= 2 * apart * F.size(F.array_intersect("common_a", "common_b"))
    return far.join(other, ["hub", "shingle"]).where(F.when(F.col("component_a") != F.col("component_b"), linked)).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _components(nodes: DataFrame, docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """The component of every linked node."""
    every = nodes.select("node", F.explode("bands").alias("band"))
    shared = every.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = stored(every.join(shared, "band"), "shared-bands")
    central = keys.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = keys.join(central, "node").groupBy("band").agg(F.max(F.struct("met", "node")).alias("hub"))
    keys = stored(keys.join(hubs, "band").select("node", F.col("hub.node").alias("hub")).distinct(), "hubs")
    candidates = nodes.select("node", "doc_id").join(central.select("node"), "node")
    sets = stored(_sets(docs.join(candidates, "doc_id").select("node", "text"), rule), "shingle-sets")
    links = stored(_confirmed(_by_hubs(keys, nodes, rule), sets, rule), "hub-links")
    names = connected_components(links)
    members = stored(_differences(keys, names, sets), "differences")
    more = stored(_by_differences(members, rule), "member-links")
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule(),
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked whose shingle sets are similar enough; ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the document that has it. A text
    without words is linked with nothing. Rows without an id link nothing; they have
    no component and stay kept. Rows that repeat an id are judged each by its own text.
    Other columns are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(sketch(docs, rule), "sketches")
    nodes = stored(
        sketches.where("doc_id is not null and set_key is not null")
        .groupBy(F.col("set_key").alias("node"))
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
        "distinct-sets")
    names = _components(nodes, docs, rule)
    named = nodes.select("node", "doc_id").join(names, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(smallest, "component").select(F.col("node").alias("set_key"), "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id.

    All columns stay. Of rows that repeat an id, one stays; rows without an id all do.
    """
    dropped = near_duplicates(docs, rule).where("not kept").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(
        docs.where("doc_id is null"))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents, by pairs of neighbouring words."""
    return near_duplicates(read_documents(spark, folder), NearDuplicateRule(words=2))
