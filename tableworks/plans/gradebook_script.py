"""The whole gradebook script as one job, in the script's order.

1. create and seed: check the raw tables, keep the clean rows with fixed types;
2. index: lay out students by group, backfill note
   search vectors and write the postings;
3. define the per-student averages view;
4. enrol a batch of new students with their grades, all or nothing each;
5. query: group peers and neighbours of an anchor, the anchor's average
   through the view, one subject's average, a word search;
6. correct attendance: look up one student-day, apply the filed fixes;
7. report: students by average, daily attendance, subject statistics.

Every table is written under one run folder; the result lists each step
with the number of rows it produced and where its output lies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tableworks.plans import attendance, gradebook as gb, search
from tableworks.session import run_folder
from tableworks.sources.tables import read_table


def run_script(spark: SparkSession, folder: str, requests: DataFrame, wanted_grades: DataFrame,
               anchor: int = gb.DEFAULT_ANCHOR, subject: str = gb.DEFAULT_SUBJECT,
               term: str = search.DEFAULT_TERM, student_id: int = attendance.DEFAULT_STUDENT,
               day: dt.date = attendance.DEFAULT_DAY) -> DataFrame:
    out = run_folder(spark, "gradebook_script")
    steps: list[tuple[str, str, DataFrame]] = []

    def keep(step: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        df.write.parquet(path)
        stored = spark.read.parquet(path)
        steps.append((step, name, stored))
        return stored

    # 1. create and seed
    raw = gb.load_tables(spark, folder)
    quarantine, clean = gb.quarantine_and_clean(raw)
    keep("create_and_seed", "quarantine", quarantine)
    tables = {name: keep("create_and_seed", name, df) for name, df in clean.items()}

    # 2. index
    gb.write_students_by_group(tables["students"], f"{out}/students_by_group")
    notes = keep("index", "notes_with_vectors", search.with_search_vectors(tables["notes"]))
    post = search.write_postings(search.postings(notes), f"{out}/postings")
    steps.append(("index", "postings", post))

    # 3-4. view, enrolment
    outcome, grown = gb.enroll_students(tables, requests, wanted_grades)
    keep("enrol", "enrolment", outcome)
    tables["students"] = keep("enrol", "students_enrolled", grown["students"])
    tables["grades"] = keep("enrol", "grades_enrolled", grown["grades"])
    view = gb.register_average_view(tables["students"], tables["grades"])

    # 5. queries
    keep("query", "group_peers_first_k", gb.group_peers_first_k(tables["students"], anchor))
    keep("query", "group_neighbors", gb.group_neighbors(tables["students"], anchor))
    keep("query", "student_average", spark.table(view).where(f"student_id = {int(anchor)}"))
    keep("query", "subject_average", gb.subject_average(tables["subjects"], tables["grades"], subject))
    keep("query", "search_notes", search.search_notes(notes, tables["students"],
                                                      search.term_lexemes(spark, term), post=post))

    # 6. attendance corrections
    keep("correct_attendance", "attendance_lookup",
         attendance.attendance_lookup(tables["attendance"], student_id, day))
    fixes = read_table(spark, folder, "attendance_fixes")
    tables["attendance"] = keep("correct_attendance", "attendance_corrected",
                                attendance.upsert_attendance(tables["attendance"], fixes))

    # 7. reports
    keep("report", "students_by_average", gb.students_by_average(tables["students"], tables["grades"]))
    keep("report", "attendance_by_day", attendance.attendance_by_day(tables["attendance"]))
    keep("report", "subject_stats", gb.subject_stats(tables["subjects"], tables["grades"]))

    rows = [(i + 1, step, name, df.count(), f"{out}/{name}") for i, (step, name, df) in enumerate(steps)]
    return spark.createDataFrame(rows, "position BIGINT, step STRING, output STRING, rows BIGINT, path STRING")
