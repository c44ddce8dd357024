"""Rank all documents for each item of a query set by the terms they share.

Items and documents are vectors over terms, and a score is their product. Each task keeps the
best documents it has met for every item and goes through its vectors in buckets
of falling length:

1. The product of two vectors is at most that of their lengths (Cauchy-Schwarz). If this is
   below the item's tenth best score so far, the item needs none of the bucket's documents, nor
   those of shorter ones.
2. Otherwise a document can only reach that score if its share in each strong term of
   the item is within bounds; documents outside are left out.
3. What remains is scored exactly, in integers.

Only the best documents of each task are shuffled. Items are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.llm.corpus import batches_of, read_documents, rows, stored
from tableworks.sources.tables import table_path

#: Turns A-Z into lower case and every ASCII character but letters and digits into a space.
#: Bytes of other characters stay, so a term is what lies between spaces.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Room for rounding where doubles bound integer scores.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SearchRule:
    """How many documents each item gets, and how the work is divided."""

    top: int = 10
    #: Terms of the items that are searched for together; their weights go to every task.
    block_terms: int = 500_000
    #: Documents of similar length that are judged together.
    bucket: int = 1024
    #: Strong terms of an item whose bounds are checked.
    focus: int = 4


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


_VECTORS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()),
                      ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def term_vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per row of (doc_id, text): ``n`` terms in all, and the number and count of each known one."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(key: int, text: str | None) -> tuple:
            terms = terms_of(text)
            counts = Counter(map(known.get, terms))
            counts.pop(None, None)
            return key, len(terms), list(counts), list(counts.values())

        return batches_of((one(*row) for row in rows(batches)), _VECTORS)

    return docs.mapInArrow(task, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Item:
    """An item's terms by their numbers, in ascending order of number, and their weights."""

    terms: np.ndarray
    weights: np.ndarray


class Best:
    """The best documents met so far for one item."""

    def __init__(self, top: int):
        self._top = top
        self.scores = np.zeros(0, np.int64)
        self.docs = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that another document needs."""
        return int(self.scores[-1]) if len(self.scores) == self._top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
        order = np.lexsort((docs, -scores))[:self._top]
        self.scores, self.docs = scores[order], docs[order]


class Bucket:
    """Vectors of similar length: entries by document, and by term with shares of the length."""

    def __init__(self, docs: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
                 lengths: np.ndarray, shares: np.ndarray):
        self.docs, self._starts, self._terms, self._impacts = docs, starts, terms, impacts
        self.longest = lengths[0]
        owners = np.repeat(np.arange(len(docs)), np.diff(starts))
        order = np.argsort(terms, kind="stable")
        self._by_term, self._owners, self._shares = terms[order], owners[order], shares[order]

    def within_bounds(self, strength: np.ndarray, terms: np.ndarray, needed: float, focus: int) -> np.ndarray:
        """Documents that may reach a cosine of ``needed`` with an item, by its strongest terms.

        With cosine c and an item's share q in a term, the document's share is at least
        q * c - sqrt((1 - q * q) * (1 - c * c)). If q < c, it is at most the same with a plus.
        """
        strongest = np.argsort(-strength, kind="stable")[:focus]
        q = strength[strongest]
        reach = np.sqrt(np.maximum((1 - q * q) * (1 - needed * needed), 0))
        lowest, highest = q * needed - reach - _ROUNDING, np.where(q < needed, q * needed + reach, 1) + _ROUNDING
        passed, checks = np.zeros(len(self.docs), np.int64), 0
        for term, low, high in zip(terms[strongest], lowest, highest, strict=True):
            if low > 0:  # else documents without the term may qualify too
                at = slice(*np.searchsorted(self._by_term, (term, term + 1)))
                passed[self._owners[at][(self._shares[at] >= low) & (self._shares[at] <= high)]] += 1
                checks += 1
        return np.flatnonzero(passed == checks)

    def scores(self, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact products of the chosen documents with an item's weights by term number."""
        if len(chosen) == len(self.docs):
            return np.add.reduceat(weights[self._terms] * self._impacts, self._starts[:-1])
        counts = np.diff(self._starts)[chosen]
        firsts = np.cumsum(counts) - counts
        entries = np.arange(counts.sum()) + np.repeat(self._starts[chosen] - firsts, counts)
        return np.add.reduceat(weights[self._terms[entries]] * self._impacts[entries], firsts)


@dataclass(frozen=True)
class Corpus:
    """What all documents have in common: how many have terms, all their terms, and a weight by term number."""

    docs: int
    terms: int
    weights: np.ndarray

    def impacts(self, n: list[int], counts: np.ndarray, per_doc: np.ndarray) -> np.ndarray:
        """What each count of a term adds to a score, for one unit of weight."""
        norms = np.array([10 + 90 * own * self.docs // self.terms for own in n], np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norms, per_doc))


def _starts(per_doc: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(per_doc)))


def _buckets(batch: pa.RecordBatch, corpus: Corpus, size: int) -> list[Bucket]:
    """The vectors of a batch by falling length. Both sides of a product bear the root of the weight."""
    keys, n, terms, counts = batch.columns
    per_doc = np.diff(terms.offsets.to_numpy())
    terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
    impacts = corpus.impacts(n.to_pylist(), counts, per_doc)
    sizes = impacts * np.sqrt(corpus.weights[terms])
    lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(per_doc)), per_doc), sizes * sizes, len(per_doc)))
    order = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
    keys, starts, found = keys.to_numpy(), _starts(per_doc), []
    for at in range(0, len(order), size):
        docs = order[at:at + size]
        own = _starts(per_doc[docs])
        entries = np.arange(own[-1]) + np.repeat(starts[docs] - own[:-1], per_doc[docs])
        shares = sizes[entries] / np.repeat(lengths[docs], per_doc[docs])
        found.append(Bucket(keys[docs], own, terms[entries], impacts[entries], lengths[docs], shares))
    return found


def _improve(best: Best, item: Item, buckets: list[Bucket], by_term: np.ndarray, rule: SearchRule) -> None:
    """Let the documents of some buckets compete for an item's best. ``by_term`` is all zeros."""
    length = math.sqrt(item.weights.sum())
    strength = np.sqrt(item.weights) / length
    by_term[item.terms] = item.weights
    for bucket in buckets:
        needed = best.least / (length * bucket.longest)
        if needed > 1 + _ROUNDING:
            break
        chosen = bucket.within_bounds(strength, item.terms, min(needed, 1.0), rule.focus)
        if len(chosen):
            best.add(bucket.scores(chosen, by_term), bucket.docs[chosen])
    by_term[item.terms] = 0


_FOUND = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _best_of_tasks(vectors: DataFrame, items: list[Item], corpus: Corpus, rule: SearchRule) -> DataFrame:
    """For each item, by its place in the list, the best documents of every task."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(rule.top) for _ in items]
        by_term = np.zeros(len(corpus.weights), np.int64)
        for batch in batches:
            buckets = _buckets(batch, corpus, rule.bucket)
            for own, item in zip(best, items, strict=True):
                _improve(own, item, buckets, by_term, rule)
        return batches_of(((at, doc, score) for at, own in enumerate(best)
                           for doc, score in zip(own.docs.tolist(), own.scores.tolist(), strict=True)), _FOUND, 1 << 14)

    return vectors.select("doc_id", "n", "terms", "counts").mapInArrow(task, "item long, doc_id long, score long")


def _search_block(docs: DataFrame, block: list[tuple[int, set[bytes]]], rule: SearchRule) -> DataFrame:
    spark = docs.sparkSession
    known = {term: at for at, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    vectors = stored(term_vectors(docs, known), "term-vectors")
    total = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(known), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n  # one row for each term of the block at most
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    items = []
    for _, terms in block:
        own = np.array(sorted(known[term] for term in terms), np.int64)
        own = own[(weights[own] > 0) & (held[own] > 0)]
        items.append(Item(own, weights[own]))
    searched = [at for at, item in enumerate(items) if len(item.terms)]
    found = _best_of_tasks(vectors, [items[at] for at in searched], Corpus(*total, weights), rule)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ids = spark.createDataFrame([(at, block[place][0]) for at, place in enumerate(searched)], "item long, item_id long")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rule.top)
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def _blocks(items: DataFrame, most_terms: int) -> Iterator[list[tuple[int, set[bytes]]]]:
    """Items with their distinct terms, in blocks of about so many terms."""
    block, held = [], 0
    for item_id, text in items.distinct().toLocalIterator():
        terms = set(terms_of(text))
        if block and held + len(terms) > most_terms:
            yield block
            block, held = [], 0
        block.append((item_id, terms))
        held += len(terms)
    if block:
        yield block


def ranked_search(docs: DataFrame, items: DataFrame, rule: SearchRule = SearchRule()) -> DataFrame:
    """The best documents (doc_id, text) of each item (item_id, text): item_id, rank, doc_id, score.

    A term's weight falls with the number of documents that hold it. A document scores higher the more
    often it has an item's terms and the shorter it is. Equal scores rank by ascending doc_id; only
    scores above 0 count, so an item may have fewer documents, or none if it has no terms. Documents with
    null or empty text count for nothing, and so do rows without a doc_id. Rows that repeat a
    doc_id rank each for itself. An item given twice is searched for once; different texts under one
    item_id are ranked apart. Other columns are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items, rule.block_terms):
        found = found.union(stored(_search_block(docs, block, rule), "ranked-documents"))
    return found


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that lie nearest to each benchmark item, to find leaked or related texts."""
    return ranked_search(read_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
