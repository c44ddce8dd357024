"""Attendance: daily reports, lookups and applying filed corrections.

Corrections (``attendance_fixes``) arrive later than the attendance rows
they correct. A correction with an allowed status updates every attendance
row of its (student, date) key, or inserts one row when the key has none;
for a key corrected several times the highest ``fix_id`` wins. The winning
fix per key is chosen with a ``row_number() == 1`` filter, pre-limited per
partition, and joined to attendance on the full key, which AQE can split if
one key is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.numbers import rounded_mean
from tableworks.operators.keys import first_per_key, missing_rows
from tableworks.operators.numbering import next_ids
from tableworks.plans.gradebook import ATTENDANCE_STATUSES
from tableworks.session import run_folder
from tableworks.sources.tables import read_table

KEY = ["student_id", "date_attended"]
COLUMNS = ["attendance_id", "student_id", "date_attended", "status"]


def split_fixes(fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, refused): fixes whose status is exactly an allowed one, and the rest."""
    ok = F.col("status").isin(list(ATTENDANCE_STATUSES))
    return fixes.where(ok), fixes.where(~ok | F.col("status").isNull())


def winning_fixes(fixes: DataFrame) -> DataFrame:
    """Per (student, date), the accepted fix with the highest ``fix_id``."""
    accepted, _ = split_fixes(fixes)
    return first_per_key(accepted, KEY, [F.desc("fix_id")])


def inserted_rows(attendance: DataFrame, fixes: DataFrame) -> DataFrame:
    """New rows for winning keys that have no attendance row, ids after the largest."""
    fresh = missing_rows(winning_fixes(fixes), attendance, KEY)
    return next_ids(fresh, attendance, "attendance_id", ["fix_id"]).select(*COLUMNS)


def upsert_attendance(attendance: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply fixes: update every row of a winning key, insert rows for new keys."""
    win = winning_fixes(fixes).select(*KEY, F.col("status").alias("_tw_new"))
    updated = attendance.join(win, KEY, "left").select(
        "attendance_id", "student_id", "date_attended",
        F.coalesce("_tw_new", "status").alias("status"))
    return updated.unionByName(inserted_rows(attendance, fixes))


def update_status(attendance: DataFrame, student_id: int, day: dt.date, status: str) -> DataFrame:
    """``UPDATE ... SET status WHERE student_id = S AND date_attended = D``."""
    hit = (F.col("student_id") == student_id) & (F.col("date_attended") == F.lit(day))
    return attendance.withColumn("status", F.when(hit, F.lit(status)).otherwise(F.col("status")))


def attendance_lookup(attendance: DataFrame, student_id: int, day: dt.date) -> DataFrame:
    return attendance.where((F.col("student_id") == student_id) & (F.col("date_attended") == F.lit(day)))


def attendance_by_day(attendance: DataFrame) -> DataFrame:
    """Per date: rows, and rows whose status is exactly present, absent or late."""
    return (attendance.groupBy("date_attended").agg(
        F.count(F.lit(1)).alias("total_students"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ATTENDANCE_STATUSES])
        .orderBy("date_attended"))


def absence_runs(attendance: DataFrame) -> DataFrame:
    """Per student, each unbroken run of missed days, and the day the student came back (NULL: not yet).

    A recorded day is missed if all its rows say exactly 'absent'. Dates without a row don't break a run.
    """
    absent = F.coalesce(F.col("status") == "absent", F.lit(False))
    days = attendance.where(F.col("student_id").isNotNull()).groupBy("student_id", F.col("date_attended").alias("day")).agg(
        F.bool_and(absent).alias("missed"))
    order = Window.partitionBy("student_id").orderBy("day")
    runs = days.withColumn("attended", F.count_if(~F.col("missed")).over(order)).withColumn("next_day", F.lead("day").over(order))
    return runs.where("missed").groupBy("student_id", "attended").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"),
        F.max_by("next_day", "day").alias("returned_on")).drop("attended")


def distinct_students_per_day(attendance: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date, an estimate of distinct non-NULL students (HyperLogLog++, ``rsd`` error)."""
    return attendance.groupBy("date_attended").agg(
        F.approx_count_distinct("student_id", rsd).cast("bigint").alias("distinct_students"))


def attendance_rate_by_group(attendance: DataFrame, students: DataFrame) -> DataFrame:
    """Per study group and month: attendance rows, present rows and the present share.

    Rows of unknown or NULL students drop out (inner join); a NULL group is its
    own group. Attendance is counted per (student, month) before the join, so
    the join sees one row per student-month; the share is exact, rounded to
    four places with halves away from zero.
    """
    month = F.trunc("date_attended", "month").alias("month")
    per_student = attendance.where(F.col("student_id").isNotNull()).groupBy("student_id", month).agg(
        F.count(F.lit(1)).alias("_tw_rows"), F.count_if(F.col("status") == "present").alias("_tw_present"))
    joined = per_student.join(students.select("student_id", "group_number"), "student_id")
    totals = joined.groupBy("group_number", "month").agg(
        F.sum("_tw_rows").cast("bigint").alias("rows"), F.sum("_tw_present").cast("bigint").alias("present"))
    return totals.withColumn("present_share", rounded_mean(F.col("present"), F.col("rows"), 4))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

DEFAULT_STUDENT = 2
DEFAULT_DAY = dt.date(2024, 10, 7)
DEFAULT_STATUS = "late"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "attendance"), read_table(spark, folder, "attendance_fixes")


def upsert_attendance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all fixes; writes the refused fixes and the new table, returns the table."""
    attendance, fixes = _inputs(spark, folder)
    out = run_folder(spark, "attendance_upsert")
    split_fixes(fixes)[1].write.mode("errorifexists").parquet(f"{out}/refused_fixes")
    upsert_attendance(attendance, fixes).write.mode("errorifexists").parquet(f"{out}/attendance")
    return spark.read.parquet(f"{out}/attendance")


def missing_attendance_rows(spark: SparkSession, folder: str) -> DataFrame:
    attendance, fixes = _inputs(spark, folder)
    return missing_rows(fixes, attendance, KEY)


def insert_attendance_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Append rows for corrected keys that have none; returns the appended rows."""
    attendance, fixes = _inputs(spark, folder)
    out = run_folder(spark, "attendance_insert")
    inserted_rows(attendance, fixes).write.parquet(f"{out}/inserted")
    inserted = spark.read.parquet(f"{out}/inserted")
    attendance.unionByName(inserted).write.parquet(f"{out}/attendance")
    return inserted


def update_attendance_status(spark: SparkSession, folder: str, student_id: int = DEFAULT_STUDENT,
                             day: dt.date = DEFAULT_DAY, status: str = DEFAULT_STATUS) -> DataFrame:
    out = f"{run_folder(spark, 'attendance_update')}/attendance"
    update_status(read_table(spark, folder, "attendance"), student_id, day, status).write.parquet(out)
    return spark.read.parquet(out)


def attendance_lookup_job(spark: SparkSession, folder: str, student_id: int = DEFAULT_STUDENT,
                          day: dt.date = DEFAULT_DAY) -> DataFrame:
    return attendance_lookup(read_table(spark, folder, "attendance"), student_id, day)


def attendance_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return attendance_by_day(read_table(spark, folder, "attendance"))


def absence_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return absence_runs(upsert_attendance(*_inputs(spark, folder)))


def attendance_report_after_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return attendance_by_day(upsert_attendance(*_inputs(spark, folder)))


def attendance_rate_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    return attendance_rate_by_group(read_table(spark, folder, "attendance"),
                                    read_table(spark, folder, "students"))


def attendance_distinct_students_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_students_per_day(read_table(spark, folder, "attendance"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_FIX_CTES = """
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id, date_attended ORDER BY fix_id DESC) AS rn
    FROM attendance_fixes WHERE status IN ('present', 'absent', 'late'))
  WHERE rn = 1),
ins AS (
  SELECT (SELECT coalesce(max(attendance_id), 0) FROM attendance)
           + row_number() OVER (ORDER BY fix_id) AS attendance_id, student_id, date_attended, status
  FROM win w WHERE NOT EXISTS (
    SELECT 1 FROM attendance a WHERE a.student_id = w.student_id AND a.date_attended = w.date_attended)),
upserted AS (
  SELECT a.attendance_id, a.student_id, a.date_attended, coalesce(w.status, a.status) AS status
  FROM attendance a LEFT JOIN win w ON a.student_id = w.student_id AND a.date_attended = w.date_attended
  UNION ALL SELECT * FROM ins)"""
_BY_DAY = """
SELECT date_attended, count(*) AS total_students,
       count(*) FILTER (WHERE status = 'present') AS present,
       count(*) FILTER (WHERE status = 'absent') AS absent,
       count(*) FILTER (WHERE status = 'late') AS late
FROM {source} GROUP BY date_attended ORDER BY date_attended"""

UPSERT_ATTENDANCE_SQL = f"WITH {_FIX_CTES} SELECT * FROM upserted"
INSERT_ATTENDANCE_IF_ABSENT_SQL = f"WITH {_FIX_CTES} SELECT * FROM ins"
MISSING_ATTENDANCE_ROWS_SQL = """
SELECT * FROM attendance_fixes f WHERE NOT EXISTS (
  SELECT 1 FROM attendance a WHERE a.student_id = f.student_id AND a.date_attended = f.date_attended)"""
ATTENDANCE_BY_DAY_SQL = _BY_DAY.format(source="attendance")
ATTENDANCE_REPORT_AFTER_FIXES_SQL = f"WITH {_FIX_CTES} " + _BY_DAY.format(source="upserted")
ATTENDANCE_LOOKUP_SQL = (f"SELECT * FROM attendance WHERE student_id = {DEFAULT_STUDENT} "
                         f"AND date_attended = DATE '{DEFAULT_DAY.isoformat()}'")
UPDATE_ATTENDANCE_STATUS_SQL = f"""
SELECT attendance_id, student_id, date_attended,
       CASE WHEN student_id = {DEFAULT_STUDENT} AND date_attended = DATE '{DEFAULT_DAY.isoformat()}'
            THEN '{DEFAULT_STATUS}' ELSE status END AS status
FROM attendance"""
ATTENDANCE_RATE_BY_GROUP_SQL = """
SELECT s.group_number, date_trunc('month', a.date_attended)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE a.status = 'present') AS present,
       CAST(CAST(sign(count(*) FILTER (WHERE a.status = 'present'))
                 * ((20000 * count(*) FILTER (WHERE a.status = 'present') + count(*)) // (2 * count(*)))
            AS DOUBLE) / 10000 AS DECIMAL(12,4)) AS present_share
FROM attendance a JOIN students s ON a.student_id = s.student_id
GROUP BY s.group_number, date_trunc('month', a.date_attended)"""
ABSENCE_RUNS_SQL = f"""WITH {_FIX_CTES},
days AS (
  SELECT student_id, date_attended AS day, count(*) = count(*) FILTER (status = 'absent') AS missed
  FROM upserted WHERE student_id IS NOT NULL GROUP BY ALL
)
SELECT student_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, returned_on
FROM (SELECT *, (SELECT min(o.day) FROM days o WHERE o.student_id = d.student_id AND o.day > d.day AND NOT o.missed) AS returned_on
      FROM days d WHERE missed)
GROUP BY student_id, returned_on"""
