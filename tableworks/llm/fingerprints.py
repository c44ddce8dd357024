"""Fingerprint documents by their telling terms, after the I-Match method.

Very common terms say nothing about a text and very rare ones are often slips, so only terms
whose document frequency lies in a band count. Small random subsets of these terms form the
lexicon. A document's fingerprint has one hash per subset: that of the document's
distinct terms in it, in sorted order. An edit changes the hashes of only those subsets that
hold a changed term, so the share of equal hashes tells how alike two texts are.

Everything runs as Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.llm.corpus import stored


@dataclass(frozen=True)
class FingerprintRule:
    """The band of document frequencies, as shares of all documents, and how its terms are divided.

    At most a document's mean number of distinct terms divided by ``rarest`` can be in so many documents.
    So the lexicon grows with the length of texts, not with their number.
    """

    rarest: float = 0.001
    commonest: float = 0.2
    #: Each term lies in one of ``2 ** subset_bits`` subsets, so each holds about one term of a usual text.
    subset_bits: int = 8
    bucket_count: int = 1 << 15
    #: Terms of a lexicon that is sent to every task, about 20 bytes each. A larger one is joined.
    most_sent: int = 500_000

    @property
    def subsets(self) -> int:
        return 1 << self.subset_bits


_DIGITS = 2
_NONE = "." * _DIGITS


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _subset(term: Column, rule: FingerprintRule) -> Column:
    """The number of a term's subset, from 0; it ascends with the term."""
    return (F.shiftright(term, 64 - rule.subset_bits) + rule.subsets // 2).cast("int")


def terms(text: Column) -> Column:
    """The distinct terms of a text, runs of letters and digits in lower case, as hashes."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


@dataclass(frozen=True)
class Lexicon:
    """The terms in the frequency band, as a table, and as a constant if they are few enough.

    The constant is an array of buckets by hash. Looking a term up in its small bucket needs neither a join
    nor a shuffle of the texts' terms.
    """

    terms: DataFrame
    buckets: Column | None


def lexicon(docs: DataFrame, rule: FingerprintRule, text_col: str = "text") -> Lexicon:
    """Count in how many documents each term is, and keep those in the frequency band."""
    found = docs.select(F.explode(terms(F.col(text_col))).alias("term"))
    total = docs.count()
    band = stored(
        found.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") >= max(2.0, rule.rarest * total)) & (F.col("n") <= max(2.0, rule.commonest * total)))
        .select("term"), "telling-terms")
    if band.count() > rule.most_sent:
        return Lexicon(band, None)
    buckets: list[list[int]] = [[] for _ in range(rule.bucket_count)]
    for row in band.toLocalIterator():
        buckets[row.term % rule.bucket_count].append(row.term)
    return Lexicon(band, F.from_json(F.lit(json.dumps(buckets)), "array<array<long>>"))


def _fingerprint(every: Column, telling: Column, rule: FingerprintRule) -> Column:
    """The fingerprint of a text by all its terms and the telling ones among them, both sorted."""
    def digits(own: Column) -> Column:
        return F.right(F.lpad(F.hex(F.xxhash64(own)), 16, "0"), F.lit(_DIGITS))

    def hashes(telling: Column) -> Column:
        """One pass over the sorted terms, in which those of a subset stand together."""
        def number(at: Column) -> Column:
            return F.coalesce(_subset(F.get(telling, at), rule), F.lit(-1))

        def joined(starts: Column) -> Column:
            return F.array_join(F.transform(starts, lambda start, at: F.concat(
                F.repeat(F.lit(_NONE), number(start) - number(F.get(starts, at - 1)) - 1),
                digits(F.slice(telling, start + 1, F.coalesce(F.get(starts, at + 1), F.size(telling)) - start)))), "")

        first = F.filter(F.sequence(F.lit(0), F.size(telling) - 1), lambda at: number(at) != number(at - 1))
        return F.rpad(_once(first, joined), rule.subsets * _DIGITS, ".")

    return _once(telling, lambda telling: F.when(
        F.size(telling) == 0, F.concat(F.lit("all:"), F.hex(F.xxhash64(every)))).otherwise(hashes(telling)))


def with_fingerprint(df: DataFrame, name: str, text_col: str, known: Lexicon,
                     rule: FingerprintRule = FingerprintRule()) -> DataFrame:
    """Add the fingerprint of a text column, a string of two hexadecimal digits per subset.

    A subset without a term of the text shows as dots. A text with no term of the lexicon has a hash
    of all its terms instead. Equal texts have equal fingerprints; a null text counts as empty.
    """
    every = F.sort_array(terms(F.coalesce(text_col, F.lit(""))))
    if known.buckets is not None:
        def is_known(term: Column) -> Column:
            return F.array_contains(F.get(known.buckets, F.pmod(term, F.lit(rule.bucket_count)).cast("int")), term)

        return df.withColumn(name, _once(every, lambda every: _fingerprint(every, F.filter(every, is_known), rule)))

    # Equal texts are looked up once. Spark splits the joins where one text or term is in very many rows.
    keyed = df.withColumn("_text_key", F.sha2(F.coalesce(text_col, F.lit("")), 256))
    telling = (keyed.select("_text_key", F.explode(every).alias("term")).distinct().join(known.terms, "term")
               .groupBy("_text_key").agg(F.sort_array(F.collect_list("term")).alias("_telling")))
    found = F.coalesce("_telling", F.array().cast("array<long>"))
    return (keyed.join(telling, "_text_key", "left")
            .withColumn(name, _once(every, lambda every: _fingerprint(every, found, rule))).drop("_text_key", "_telling"))


def likeness(a: Column, b: Column, rule: FingerprintRule) -> Column:
    """The share of equal hashes among the subsets that either text has terms in, from 0 to 1."""
    def part(of: Column, at: Column) -> Column:
        return F.substring(of, at * _DIGITS + 1, F.lit(_DIGITS))

    places = F.sequence(F.lit(0), F.lit(rule.subsets - 1))
    used = F.size(F.filter(places, lambda at: (part(a, at) != _NONE) | (part(b, at) != _NONE)))
    equal = F.size(F.filter(places, lambda at: (part(a, at) == part(b, at)) & (part(a, at) != _NONE)))
    return (F.when(a == b, F.lit(1.0)).when(a.startswith("all:") | b.startswith("all:"), F.lit(0.0))
            .otherwise(equal / used))


def fingerprint_documents(docs: DataFrame, rule: FingerprintRule = FingerprintRule(), id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and fingerprint, by the terms that are telling in this corpus.

    Null ids and repeated rows stay as they are; other columns are left out.
    """
    known = lexicon(docs, rule, text_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return with_fingerprint(texts, "fingerprint", "text", known, rule).select("doc_id", "fingerprint")
