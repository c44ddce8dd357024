"""Mix sources to target weights by repeating each document a Poisson number of times.

A source's mean repetition rate is its target share of the corpus over its present
share. Every document draws its own count: a hash of its id and the seed is a uniform
number, and the Poisson distribution with its source's rate is inverted there. Each
document is then repeated by its count, and all copies are put into random order.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.corpus import read_documents

#: Source tables with at most so many rows are sent to every task; larger ones are joined by a shuffle.
_MOST_SENT = 10_000


def _poisson_steps(rates: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... until it is 1 in double precision."""
    def steps(rate: float) -> np.ndarray:
        most = int(rate + 12 * np.sqrt(rate) + 30)
        k = np.arange(1, most + 1)
        logs = np.concatenate([[0.0], np.cumsum(np.log(max(rate, 1e-300)) - np.log(k))]) - rate
        return np.minimum(np.cumsum(np.exp(logs)), 1.0)

    return F.pandas_udf(lambda found: found.map(steps), "array<double>")(rates)


def _uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that the seed and the columns' values determine."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, targets: Mapping[str, float] | None = None, power: float = 0.5,
                     growth: float = 1.0) -> DataFrame:
    """Per source: its characters and the mean number of times its documents are repeated.

    ``targets`` are weights by source; sources without one get 0. Without targets, a
    source weighs its size to the ``power``, which evens out large and small ones. The mix
    has ``growth`` times the characters of the corpus.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("_source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if targets is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame(list(targets.items()) or [("", 0.0)], "_source string, weight double")
        weighed = sizes.join(given, "_source", "left").fillna(0.0, ["weight"])
    sums = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    scale = growth * (sums.all_size or 0) / (sums.all_weight or 1)
    return weighed.withColumn("rate", F.col("weight") * F.lit(float(scale)) / F.col("size"))


def mix_sources(docs: DataFrame, targets: Mapping[str, float] | None = None, power: float = 0.5,
                growth: float = 1.0, seed: int = 11, copy_col: str | None = None) -> DataFrame:
    """The documents of the mix in random order, with their columns and, if named, the copy's number.

    A null source is one source, named by the empty string. Rows that repeat an id draw the
    same number; rows without an id draw by their text.
    """
    rates = repetition_rates(docs, targets, power, growth).select("_source", _poisson_steps(F.col("rate")).alias("_steps"))
    if rates.limit(_MOST_SENT + 1).count() <= _MOST_SENT:
        rates = F.broadcast(rates)
    drawn = F.when(F.col("doc_id").isNotNull(), _uniform(seed, "doc_id")).otherwise(_uniform(seed, "text"))
    repeated = (
        docs.withColumn("_drawn", drawn)
        .join(rates, F.coalesce("source", F.lit("")) == F.col("_source"))
        .withColumn("_count", F.size(F.filter("_steps", lambda step: step <= F.col("_drawn"))))
        .where("_count > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_count")))
        .withColumn("_order", F.xxhash64(F.lit(~seed), "doc_id", "_copy", F.when(F.col("doc_id").isNull(), F.col("text"))))
        .select(*docs.columns, "_copy", "_order")
    )
    mixed = repeated.repartition("_order").sortWithinPartitions("_order").drop("_order")
    return mixed.withColumnRenamed("_copy", copy_col) if copy_col else mixed.drop("_copy")


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder, mixed so that large sources weigh less; one row per copy."""
    return mix_sources(read_documents(spark, folder), copy_col="copy")
