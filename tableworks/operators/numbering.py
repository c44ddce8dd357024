"""Dense row numbering over a total order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves the whole table into one
task. Here the rows are range-partitioned on the order, numbered inside each
partition, and shifted by the row counts of the partitions before them. The
partitioned, numbered rows are checkpointed once so the counting pass and the
numbering pass see identical partitions even if the range sample or an
executor changes in between. The offsets table has one row per partition,
so broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableworks.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_positions(df: DataFrame, order: Sequence[Column | str], name: str = "pos",
                    start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based (or ``start``-based) position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic. Without ``partitions`` the range shuffle
    uses ``spark.sql.shuffle.partitions`` and adaptive execution may merge
    neighbouring ranges, which keeps their order.
    """
    cols = _as_columns(order)
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    numbered = (
        ranged
        .sortWithinPartitions(*cols)
        .withColumn("_tw_mid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    part = F.shiftright(F.col("_tw_mid"), _LOCAL_BITS)
    local = F.col("_tw_mid") - F.shiftleft(part, _LOCAL_BITS)
    counts = numbered.groupBy(part.alias("_tw_part")).agg(F.count(F.lit(1)).alias("_tw_n"))
    offsets = counts.select(
        "_tw_part",
        (F.sum("_tw_n").over(Window.orderBy("_tw_part")
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_tw_off"),
    ).fillna(0, subset=["_tw_off"])
    return (
        numbered.withColumn("_tw_part", part).withColumn("_tw_local", local)
        .join(F.broadcast(offsets), "_tw_part")
        .withColumn(name, F.col("_tw_off") + F.col("_tw_local") + F.lit(start))
        .drop("_tw_mid", "_tw_part", "_tw_local", "_tw_off")
    )


def next_ids(df: DataFrame, existing: DataFrame, id_col: str, order: Sequence[Column | str],
             name: str | None = None, start: int | None = None) -> DataFrame:
    """Give each row of ``df`` a new key above the largest ``existing[id_col]``.

    Keys run M + 1, M + 2, ... in ``order``, where M is the largest existing
    key (0 for an empty table) or ``start - 1`` when ``start`` is given, so a
    sequence that must never reuse a deleted top key can pass its own start.
    """
    name = name or id_col
    if start is None:
        top = existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
        base = top + F.lit(1)
    else:
        base = F.lit(start)
    return dense_positions(df, order, name="_tw_rank").withColumn(
        name, (base + F.col("_tw_rank")).cast("bigint")).drop("_tw_rank")
