"""End-of-term rows, absence runs and customer retention against reference SQL."""

from __future__ import annotations

import pytest

from tableworks.plans import attendance, sales, term_report
from tests.oracle import assert_same_rows

CASES = [(term_report.student_term_report_job, term_report.STUDENT_TERM_REPORT_SQL),
         (attendance.absence_runs_job, attendance.ABSENCE_RUNS_SQL),
         (sales.customer_retention_job, sales.CUSTOMER_RETENTION_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    assert assert_same_rows(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql) > 0
