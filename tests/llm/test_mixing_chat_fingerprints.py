"""Source mixing, chat formatting and fingerprints."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tableworks.llm import chat_format, fingerprints, mixing


def test_mix_reaches_target_weights(spark, odd_docs, no_docs):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
        F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "small").alias("source"))
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0}, copy_col="copy").cache()
    sizes = {row.source: row["count"] for row in mixed.groupBy("source").count().collect()}
    assert sizes.keys() == {"big", "small"}
    assert all(abs(n - 15_000) < 5 * math.sqrt(15_000 * 5) for n in sizes.values())
    copies = Counter(row["count"] for row in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert all(abs(copies[k] / 3000 - math.exp(-5) * 5 ** k / math.factorial(k)) < 0.04 for k in range(1, 12))
    order = [row.doc_id for row in mixed.where("source = 'big'").select("doc_id").collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05
    again = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0}, copy_col="copy")
    assert again.exceptAll(mixed).isEmpty()
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns and mixing.mix_sources(odd_docs).count() > 0
    assert mixing.mix_sources(no_docs).count() == 0


def test_conversations_are_read_back(spark):
    # Made-up turns, full of the marks of chat templates.
    rng = random.Random(4)
    marks = ["</turn>", "<turn ", ">", "\\", "<\\/turn>", "\\\\", "<", "/turn>", "&gt;", "&amp;", "\n", "😀", "word ", ""]
    rows = [(i % 40, rng.choice([None, 0, 1, 2, 3]), rng.choice(["user", "assistant", "a>b", "</turn>", "&lt;", None]),
             rng.choice([None, "".join(rng.choices(marks, k=8))])) for i in range(600)]
    rows += [(None, 1, "assistant", "no key"), rows[3]]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = formatted.withColumn("turns", chat_format.parse_turns(F.col("formatted"))).withColumn(
        "scored", chat_format.loss_text(F.col("formatted"), F.col("loss_spans"))).collect()
    source = defaultdict(list)
    for key, turn, role, text in rows:
        source[key].append((-1 if turn is None else turn, role or "", text or ""))
    assert {row.conv_id for row in found} == source.keys()
    for row in found:
        turns = sorted(source[row.conv_id], key=lambda t: (t[0], t[1].encode(), t[2].encode()))
        assert [tuple(t) for t in row.turns] == [t[1:] for t in turns]
        assert row.scored == "".join(text for _, role, text in turns if role == "assistant")
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(empty).count() == 0


def test_fingerprints_follow_the_edits(spark, odd_docs, no_docs):
    rng = random.Random(9)
    words = [f"term{i}" for i in range(3000)]
    rows = []
    for i in range(0, 600, 3):
        text = rng.choices(words, k=300)
        slightly = [w if rng.random() > 0.05 else rng.choice(words) for w in text]
        half = text[:150] + rng.choices(words, k=150)
        rows += [(i, " ".join(text)), (i + 1, " ".join(slightly)), (i + 2, " ".join(half))]
    rule = fingerprints.FingerprintRule()
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), rule).collect()}
    pairs = [(found[i], found[i + 1], found[i + 2], found[(i + 3) % 600]) for i in range(0, 600, 3)]
    near = spark.createDataFrame(pairs, "a string, b string, c string, d string").select(
        *(fingerprints.likeness(F.col("a"), F.col(x), rule).alias(f"near_{x}") for x in "abcd"))
    same, slight, half, other = near.agg(*(F.avg(x) for x in near.columns)).first()
    assert same == 1 and slight > 0.7 and 0.1 < half < 0.5 and other < half / 3
    odd = fingerprints.fingerprint_documents(odd_docs).join(odd_docs.select("doc_id", "text"), "doc_id")
    assert odd.groupBy("text").agg(F.countDistinct("fingerprint").alias("n")).where("n > 1 AND text <> ''").isEmpty()
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_every_term_of_the_band_counts(spark):
    """Texts of one telling term each: none is left with a hash of all its terms, and each term has one place."""
    docs = spark.createDataFrame([(i, f"term{i // 2}") for i in range(200)], "doc_id long, text string")
    found = [row.fingerprint for row in fingerprints.fingerprint_documents(docs).collect()]
    assert all(len(f) == 512 and len(f.replace(".", "")) == 2 for f in found)
    assert len({f.rstrip(".").count(".") // 2 for f in found}) > 60
