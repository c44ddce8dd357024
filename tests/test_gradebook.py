"""Gradebook: constraint checks, reports, group queries, deletes, enrolment, layouts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tableworks.plans import gradebook as gb
from tableworks.plans.search import with_search_vectors
from tests.oracle import assert_same_rows

CASES = [
    (gb.check_not_null, gb.CHECK_NOT_NULL_SQL),
    (gb.check_unique, gb.CHECK_UNIQUE_SQL),
    (gb.check_max_length, gb.CHECK_MAX_LENGTH_SQL),
    (gb.check_grade_range, gb.CHECK_GRADE_RANGE_SQL),
    (gb.check_attendance_status, gb.CHECK_ATTENDANCE_STATUS_SQL),
    (gb.check_foreign_keys, gb.CHECK_FOREIGN_KEYS_SQL),
    (gb.student_avg_grades_job, gb.STUDENT_AVG_GRADES_SQL),
    (gb.students_by_average_job, gb.STUDENTS_BY_AVERAGE_SQL),
    (gb.student_average_lookup, gb.STUDENT_AVERAGE_LOOKUP_SQL),
    (gb.subject_average_job, gb.SUBJECT_AVERAGE_SQL),
    (gb.subject_stats_job, gb.SUBJECT_STATS_SQL),
    (gb.group_members_job, gb.GROUP_MEMBERS_SQL),
    (gb.group_peers_first_k_job, gb.GROUP_PEERS_FIRST_K_SQL),
    (gb.group_neighbors_job, gb.GROUP_NEIGHBORS_SQL),
    (gb.students_partitioned_by_group, gb.STUDENTS_PARTITIONED_BY_GROUP_SQL),
    (gb.grades_bucketed_by_student, gb.GRADES_BUCKETED_BY_STUDENT_SQL),
    (gb.delete_students_cascade, gb.DELETE_STUDENTS_CASCADE_SQL),
    (gb.delete_subjects_cascade, gb.DELETE_SUBJECTS_CASCADE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), medium, sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_odd_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql)


def test_subject_stats_order(spark, medium):
    assert_same_rows(gb.subject_stats_job(spark, medium), medium, gb.SUBJECT_STATS_SQL, ordered=True)


def _seed(spark):
    students = spark.createDataFrame(
        [(1, "Ann", "G1"), (2, "Bob", "G1"), (3, "Cid", "G1"), (4, "Dan", "G1"), (5, "Eve", "G1"),
         (6, "Fay", "G1"), (7, "Gus", "G1"), (8, "Hal", "G2"), (9, "Ivy", None)],
        "student_id BIGINT, full_name STRING, group_number STRING")
    subjects = spark.createDataFrame([(1, "Calc"), (2, "Geo"), (3, "Info")],
                                     "subject_id BIGINT, subject_name STRING")
    grades = spark.createDataFrame(
        [(1, 1, 1, 5, None), (2, 1, 2, 4, None), (3, 2, 1, 4, None), (4, 2, 1, 3, None),
         (5, 2, 1, 5, None), (6, None, 1, 2, None), (7, 99, 3, 5, None), (8, 3, 3, None, None)],
        "grade_id BIGINT, student_id BIGINT, subject_id BIGINT, grade INT, created_at TIMESTAMP_NTZ")
    return {"students": students, "subjects": subjects, "grades": grades}


def test_averages_round_half_away_from_zero(spark):
    t = _seed(spark)
    rows = {r.student_id: (r.average_grade, r.total_grades)
            for r in gb.student_avg_grades(t["students"], t["grades"]).collect()}
    assert rows[1] == (Decimal("4.50"), 2)
    assert rows[2] == (Decimal("4.00"), 3)
    assert rows[3] == (None, 1)          # only a NULL grade
    assert rows[4] == (None, 0)          # no grades at all
    ranked = gb.students_by_average(t["students"], t["grades"]).orderBy("rank").collect()
    assert [r.student_id for r in ranked][:3] == [3, 4, 5]   # NULL averages first, by id
    assert [r.rank for r in ranked] == list(range(1, 10))


def test_exact_rounding_on_large_counts(spark):
    # 805 / 201 = 4.00497...; a decimal average rounded twice would give 4.01
    grades = spark.range(201).selectExpr(
        "id AS grade_id", "1L AS student_id", "1L AS subject_id",
        "CAST(CASE WHEN id < 1 THEN 5 ELSE 4 END AS INT) AS grade",
        "CAST(NULL AS TIMESTAMP_NTZ) AS created_at")
    students = spark.createDataFrame([(1, "A", "G")], "student_id BIGINT, full_name STRING, group_number STRING")
    row = gb.student_avg_grades(students, grades).first()
    assert row.average_grade == Decimal("4.00")


def test_groups(spark):
    s = _seed(spark)["students"]
    assert [r.student_id for r in gb.group_peers_first_k(s, 6).collect()] == [1, 2, 3, 4, 5]
    assert [(r.student_id, r.pos) for r in gb.group_neighbors(s, 6).orderBy("pos").collect()] == [
        (4, 1), (5, 2), (7, 3)]
    assert gb.group_members(s, 9).count() == 0          # NULL group
    assert gb.group_members(s, 123).count() == 0        # unknown anchor


def test_cascade_keeps_null_and_orphan_children(spark):
    t = _seed(spark)
    t["attendance"] = spark.createDataFrame([], "attendance_id BIGINT, student_id BIGINT, date_attended DATE, "
                                                "status STRING")
    t["notes"] = spark.createDataFrame([], "note_id BIGINT, student_id BIGINT, note_text STRING, "
                                           "created_at TIMESTAMP_NTZ")
    after = gb.delete_students(t, t["students"].where("student_id = 2").select("student_id"))
    assert sorted(r.grade_id for r in after["grades"].collect()) == [1, 2, 6, 7, 8]
    after = gb.delete_subjects(t, [1, 42])
    assert sorted(r.grade_id for r in after["grades"].collect()) == [2, 7, 8]


def test_enrolment_is_all_or_nothing(spark):
    t = _seed(spark)
    requests = spark.createDataFrame(
        [(10, "New One", "G3"), (20, "Bad Grade", "G3"), (30, None, "G3"), (40, "x" * 101, "G3"),
         (50, "No Grades", "G4")], "batch_key BIGINT, full_name STRING, group_number STRING")
    wanted = spark.createDataFrame(
        [(10, 1, 1, 5), (10, 2, 2, 4), (20, 1, 1, 6), (20, 2, 2, 5), (30, 1, 1, 5), (40, 1, 7, 5)],
        "batch_key BIGINT, item BIGINT, subject_id BIGINT, grade INT")
    outcome, tables = gb.enroll_students(t, requests, wanted)
    got = {r.batch_key: (r.status, r.student_id, r.grades_added) for r in outcome.collect()}
    assert got == {10: ("enrolled", 10, 2), 20: ("refused", None, 0), 30: ("refused", None, 0),
                   40: ("refused", None, 0), 50: ("enrolled", 11, 0)}
    new = tables["grades"].where("grade_id > 8").orderBy("grade_id").collect()
    assert [(r.grade_id, r.student_id, r.subject_id) for r in new] == [(9, 10, 1), (10, 10, 2)]


def test_apply_defaults_keeps_supplied_values(spark):
    now = dt.datetime(2025, 9, 1)
    t = _seed(spark)["grades"]
    filled = gb.apply_created_at(t.drop("created_at"), now)
    assert {r.created_at for r in filled.collect()} == {now}
    kept = gb.apply_created_at(t, now)
    assert {r.created_at for r in kept.collect()} == {None}


def test_group_layout_prunes(spark, medium):
    from tableworks.session import run_folder
    from tableworks.sources.tables import read_table
    path = f"{run_folder(spark, 'layout_test')}/students"
    gb.write_students_by_group(read_table(spark, medium, "students"), path)
    one = gb.read_students_by_group(spark, path, gb.DEFAULT_GROUP)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(group_key" in plan
    want = read_table(spark, medium, "students").where(f"group_number = '{gb.DEFAULT_GROUP}'")
    assert sorted(one.collect()) == sorted(want.collect())


def test_bucketed_totals_need_no_shuffle(spark, medium):
    from tableworks.session import run_folder
    from tableworks.sources.tables import read_table
    out = run_folder(spark, "bucket_test")
    stored = gb.write_grades_by_student(read_table(spark, medium, "grades"),
                                        "grades_bucket_test_" + out[-8:], f"{out}/g", 8)
    plan = gb.student_grade_totals(stored)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert len(stored.inputFiles()) == 8


def test_load_stores_the_clean_rows(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    found = gb.gradebook_load(spark, folder, f"{scratch}/gradebook")
    quarantine, clean = gb.quarantine_and_clean(gb.load_tables(spark, folder))

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(found) == rows(spark.read.parquet(f"{scratch}/gradebook/quarantine")) == rows(quarantine)
    clean["notes"] = with_search_vectors(clean["notes"])
    for name, expected in clean.items():
        assert rows(spark.read.parquet(f"{scratch}/gradebook/{name}")) == rows(expected), name


def test_load_quarantines_children_of_quarantined_parents(spark, data_root):
    from pyspark.sql import functions as F
    folder = f"{data_root}/odd"
    tables = gb.load_tables(spark, folder)
    quarantine, clean = gb.quarantine_and_clean(tables)
    q = quarantine.cache()
    # every own-table rule is reported as by the single checks
    cols = ["table_name", "row_id", "column_name"]
    singles = {
        "not_null": gb.not_null_violations(tables).select(*cols),
        "unique": gb.unique_violations(tables).select(*cols),
        "max_length": gb.max_length_violations(tables).select(*cols),
        "range": gb.grade_range_violations(tables["grades"]).select(
            F.lit("grades").alias("table_name"), F.col("grade_id").alias("row_id"),
            F.lit("grade").alias("column_name")),
        "allowed_values": gb.attendance_status_violations(tables["attendance"]).select(
            F.lit("attendance").alias("table_name"), F.col("attendance_id").alias("row_id"),
            F.lit("status").alias("column_name")),
    }
    for rule, single in singles.items():
        got = sorted(map(tuple, q.where(F.col("rule") == rule).select(*cols).collect()), key=repr)
        assert got == sorted(map(tuple, single.collect()), key=repr), rule
    # clean rows have no violation, and clean children only reference clean parents
    for name, df in clean.items():
        bad = q.where(F.col("table_name") == name).select(F.col("row_id").alias(gb.KEYS[name]))
        assert df.join(bad, gb.KEYS[name], "left_semi").count() == 0
    for child, col, parent, key in gb.FOREIGN_KEYS:
        refs = clean[child].where(F.col(col).isNotNull()).select(col)
        assert refs.join(clean[parent].select(F.col(key).alias(col)), col, "left_anti").count() == 0
    total = sum(df.count() for df in clean.values())
    assert total + q.select("table_name", "row_id").distinct().count() >= \
        sum(df.count() for df in tables.values()) - q.where("row_id IS NULL").count()
