"""Find near-duplicate documents whose SimHash fingerprints differ in a few bits.

Two fingerprints within ``radius`` bits of each other have one in the middle between them.
So every fingerprint emits all variants within half the radius, and those that are
close to each other meet at a variant. Only so many fingerprints lie that near to a variant,
however many documents there are: equal fingerprints count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.llm.components import connected_components
from tableworks.llm.corpus import batches_of, read_documents, rows, stored

_BITS = 64
#: Shingles whose bits are counted at a time, to bound a long text's memory.
_AT_ONCE = 1 << 14
#: Tasks that share the documents of one fingerprint when these get their component.
_SHARES = 32
_FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text: each bit has the value it has in most shingle hashes.

    Shingles are runs of ``words`` neighbouring words, repeats included, with A-Z in lower
    case; a text with fewer words is one shingle. A bit set in just half of them is 0. A text
    without words has fingerprint 0. The result is signed, as Spark's long.
    """
    parts = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not parts:
        return 0
    count = max(1, len(parts) - words + 1)
    set_bits = np.zeros(_BITS, np.int64)
    for start in range(0, count, _AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(parts[at:at + words]), seed)
                           for at in range(start, min(start + _AT_ONCE, count))], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, _BITS)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Per row of (doc_id, text), the fingerprint ``bits`` of the whole text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(((key, simhash(text, words)) for key, text in rows(batches)), _FINGERPRINTS, 1 << 14)

    return docs.mapInArrow(task, "doc_id long, bits long")


def _flips(most: int) -> list[int]:
    """All 64-bit masks with at most so many bits set, as signed numbers."""
    masks = (sum(1 << bit for bit in chosen) for n in range(most + 1) for chosen in combinations(range(_BITS), n))
    return [mask - (1 << _BITS) if mask >> (_BITS - 1) else mask for mask in masks]


def close_pairs(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``bits`` within the radius that connect all which are.

    At each variant, one fingerprint within the smaller half of the radius stands for the others:
    it is linked to every one within the larger half. So all that meet there are connected without
    pairing each with each.
    """
    smaller, larger = radius // 2, radius - radius // 2
    near = distinct.select("bits", F.explode(F.lit(_flips(larger))).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("variant"),
        F.when(F.bit_count("flip") <= smaller, F.col("bits")).alias("center"))
    met = near.withColumn("center", F.min("center").over(Window.partitionBy("variant")))
    pairs = met.where("bits <> center").select(F.col("center").alias("a"), F.col("bits").alias("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def simhash_classes(docs: DataFrame, radius: int = 2, words: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked whose fingerprints differ in at most ``radius`` bits, those without words
    or text (fingerprint 0) included; ``component_id`` is the smallest id that links reach. A row
    without an id has a fingerprint, but links nothing and has no component. Rows that
    repeat an id are linked each by its own text. An empty table gives no rows. Other columns are
    left out.
    """
    found = stored(fingerprints(docs.select(F.col(id_col).cast("long"), F.col(text_col)), words), "simhashes")
    groups = stored(found.where("doc_id is not null").groupBy("bits").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "distinct-simhashes")
    names = connected_components(close_pairs(groups.select("bits"), radius))
    named = groups.join(names.withColumnRenamed("node", "bits"), "bits", "left")
    smallest = named.where("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    shared = named.where("n > 1 or component is not null").join(smallest, "component", "left").select(
        "bits", F.coalesce("smallest", "first").alias("component_id"),
        F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))).alias("share"))
    return (found.withColumn("share", F.pmod(F.hash("doc_id"), F.lit(_SHARES))).join(shared, ["bits", "share"], "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def corpus_simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of all documents whose fingerprints of word triples differ in at most two bits."""
    return simhash_classes(read_documents(spark, folder))
