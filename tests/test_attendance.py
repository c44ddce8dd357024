"""Attendance: fixes, reports and the approximate distinct count."""

from __future__ import annotations

import datetime as dt

import pytest

from tableworks.plans import attendance as at
from tableworks.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (at.upsert_attendance_job, at.UPSERT_ATTENDANCE_SQL),
    (at.insert_attendance_if_absent, at.INSERT_ATTENDANCE_IF_ABSENT_SQL),
    (at.missing_attendance_rows, at.MISSING_ATTENDANCE_ROWS_SQL),
    (at.attendance_by_day_job, at.ATTENDANCE_BY_DAY_SQL),
    (at.attendance_report_after_fixes, at.ATTENDANCE_REPORT_AFTER_FIXES_SQL),
    (at.attendance_lookup_job, at.ATTENDANCE_LOOKUP_SQL),
    (at.update_attendance_status, at.UPDATE_ATTENDANCE_STATUS_SQL),
    (at.attendance_rate_by_group_job, at.ATTENDANCE_RATE_BY_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_approximate_distinct_within_bounds(spark, medium):
    got = {r.date_attended: r.distinct_students
           for r in at.attendance_distinct_students_approx(spark, medium).collect()}
    exact = dict(duckdb_rows(medium, "SELECT date_attended, count(DISTINCT student_id) "
                                     "FROM attendance GROUP BY 1"))
    assert got.keys() == exact.keys()
    errors = [abs(got[d] - e) / e if e else float(got[d] != 0) for d, e in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_upsert_is_idempotent_and_updates_every_match(spark):
    attendance = spark.createDataFrame(
        [(1, 5, dt.date(2024, 3, 1), "absent"), (2, 5, dt.date(2024, 3, 1), "late"),
         (3, None, dt.date(2024, 3, 1), "present"), (4, 6, dt.date(2024, 3, 2), "present")],
        "attendance_id BIGINT, student_id BIGINT, date_attended DATE, status STRING")
    fixes = spark.createDataFrame(
        [(1, 5, dt.date(2024, 3, 1), "present", dt.datetime(2024, 3, 5)),
         (2, 5, dt.date(2024, 3, 1), "late", dt.datetime(2024, 3, 4)),      # later id wins
         (3, 7, dt.date(2024, 3, 1), "absent", dt.datetime(2024, 3, 4)),
         (4, 8, dt.date(2024, 3, 1), "Present", dt.datetime(2024, 3, 4)),   # refused spelling
         (5, 7, dt.date(2024, 3, 2), "present", dt.datetime(2024, 3, 4))],
        "fix_id BIGINT, student_id BIGINT, date_attended DATE, status STRING, entered_at TIMESTAMP_NTZ")
    once = at.upsert_attendance(attendance, fixes)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(1, 5, dt.date(2024, 3, 1), "late"), (2, 5, dt.date(2024, 3, 1), "late"),
                    (3, None, dt.date(2024, 3, 1), "present"), (4, 6, dt.date(2024, 3, 2), "present"),
                    (5, 7, dt.date(2024, 3, 1), "absent"), (6, 7, dt.date(2024, 3, 2), "present")]
    twice = sorted(tuple(r) for r in at.upsert_attendance(once, fixes).collect())
    assert twice == rows
    assert at.split_fixes(fixes)[1].count() == 1


def test_by_day_counts_rows_not_students(spark, small):
    got = at.attendance_by_day(read_table(spark, small, "attendance")).collect()
    assert all(r.present + r.absent + r.late <= r.total_students for r in got)
