"""Attendance corrections applied continuously as they are filed.

Fixes arrive as Parquet files in filing order (``entered_at``, then
``fix_id``). The stream keeps no state: it appends every fix to a log, with
refused spellings apart, through the exactly-once file sink.

The current attendance table is the starting table merged with the log on
read: of a key's fixes the one with the highest ``fix_id`` wins, whenever it
arrived. Every row of a corrected key takes the winning status and keeps
its id; a key without rows gets one inserted row whose id is the starting
table's largest id plus the id of the key's first fix to arrive, so ids never
collide, never change once given, and each new key inserts exactly one row.
Reading combines the log by key before its one join, instead of rewriting
the whole table every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.plans.attendance import KEY
from tableworks.plans.gradebook import ATTENDANCE_STATUSES
from tableworks.sources.tables import SCHEMAS
from tableworks.streaming.common import file_stream, run_available

_LOG = f"{SCHEMAS['attendance_fixes']}, arrived_at TIMESTAMP, outcome STRING"


def apply_fixes_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """Run (or resume) the corrections stream from ``source`` until caught up."""
    known = F.coalesce(F.col("status").isin(list(ATTENDANCE_STATUSES)), F.lit(False))
    fixes = file_stream(spark, source, SCHEMAS["attendance_fixes"], files_per_batch).select(
        "*", F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.when(known, "accepted").otherwise("refused").alias("outcome"))
    run_available(fixes, f"{out}/fixes", f"{out}/_checkpoint", partition_by=["outcome"])


def _logged(spark: SparkSession, out: str, outcome: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(f"{out}/fixes").where(F.col("outcome") == outcome)


def current_attendance(spark: SparkSession, start: DataFrame, out: str) -> DataFrame:
    """The attendance table now: ``start`` merged with the fixes logged so far."""
    winners = _logged(spark, out, "accepted").groupBy(*KEY).agg(
        F.max(F.struct("fix_id", "status"))["status"].alias("_tw_new"),
        F.min(F.struct("arrived_at", "entered_at", "fix_id"))["fix_id"].alias("_tw_first"))
    updated = start.join(winners, KEY, "left").select(
        "attendance_id", "student_id", "date_attended", F.coalesce("_tw_new", "status").alias("status"))
    top = start.select(F.coalesce(F.max("attendance_id"), F.lit(0))).scalar()
    inserted = winners.join(start.select(*KEY), KEY, "left_anti").select(
        (top + F.col("_tw_first")).alias("attendance_id"), "student_id", "date_attended",
        F.col("_tw_new").alias("status"))
    return updated.unionByName(inserted)


def refused_fixes(spark: SparkSession, out: str) -> DataFrame:
    return _logged(spark, out, "refused")
