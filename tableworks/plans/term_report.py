"""One end-of-term row per student: grades, corrected attendance and notes.

Each kind of record is counted per student before it is joined, so records of one kind can't
multiply those of another, and a student with very many records is counted in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.plans import attendance as att
from tableworks.plans import gradebook
from tableworks.sources.tables import read_table


def student_term_report(students: DataFrame, grades: DataFrame, attendance: DataFrame, notes: DataFrame) -> DataFrame:
    """Every student with average grade and numbers of grades, attendance rows by status, and notes."""
    def per_student(rows: DataFrame, **counts: F.Column) -> DataFrame:
        return rows.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
            *(F.count_if(test).alias(name) for name, test in counts.items()))

    days = per_student(attendance, attendance_rows=F.lit(True),
                       **{status: F.col("status") == status for status in gradebook.ATTENDANCE_STATUSES})
    written = per_student(notes, notes=F.lit(True))
    return (gradebook.student_avg_grades(students, grades).join(days, "student_id", "left").join(written, "student_id", "left")
            .fillna(0, ["attendance_rows", *gradebook.ATTENDANCE_STATUSES, "notes"]))


def student_term_report_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = gradebook.load_tables(spark, folder)
    corrected = att.upsert_attendance(tables["attendance"], read_table(spark, folder, "attendance_fixes"))
    return student_term_report(tables["students"], tables["grades"], corrected, tables["notes"])


STUDENT_TERM_REPORT_SQL = f"""
SELECT g.*, coalesce(a.rows, 0) AS attendance_rows, coalesce(present, 0) AS present, coalesce(absent, 0) AS absent,
       coalesce(late, 0) AS late, coalesce(n.notes, 0) AS notes
FROM ({gradebook.STUDENT_AVG_GRADES_SQL}) g
LEFT JOIN (
  SELECT student_id, count(*) AS rows, count(*) FILTER (status = 'present') AS present,
         count(*) FILTER (status = 'absent') AS absent, count(*) FILTER (status = 'late') AS late
  FROM ({att.UPSERT_ATTENDANCE_SQL}) GROUP BY student_id) a ON a.student_id = g.student_id
LEFT JOIN (SELECT student_id, count(*) AS notes FROM notes GROUP BY student_id) n ON n.student_id = g.student_id"""
