"""Jobs that write their results, text edge cases, and balances by day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tableworks.functions.numbers import UNSIGNED_DIGITS, plain_number_text, rounded_mean
from tableworks.operators.quality import char_length
from tableworks.plans import catalog, gradebook, ledger, search
from tableworks.sources.extracts import read_extract_csv


def test_means_of_millions_of_rows_are_exact(spark):
    rows = [(2_406_002, 1_200_001, "2.00"), (5 * 10**15 + 1, 10**15, "5.00"), (10**12 * 3 + 5 * 10**9, 10**12, "3.01"), (0, 0, None)]
    found = spark.createDataFrame(rows, "s long, n long, m string").select(rounded_mean(F.col("s"), F.col("n")), "m").collect()
    assert [r[0] for r in found] == [m and Decimal(m) for *_, m in rows]


def test_number_text_reads_back(spark):
    values = [1.23456789012345e-4, 1e-13, -2.5e-7, 1.5e15, 1.2345678901234567e19, 12345678.25, 5e-324, 1.7976931348623157e308]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(plain_number_text(F.col("x"))).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)


def test_text_edges(spark, scratch):
    df = spark.createDataFrame([("ab   \n",), ("ab   ",), ("70\r",), ("70",)], "x string")
    assert [tuple(r) for r in df.select(char_length("x"), F.col("x").rlike(UNSIGNED_DIGITS)).collect()] == [
        (6, False), (2, False), (3, False), (2, True)]
    group = "Группа" * 12
    gradebook.write_students_by_group(spark.createDataFrame([(1, "A", group), (2, "B", None)], "student_id long, full_name string, group_number string"), f"{scratch}/groups")
    assert [r.student_id for r in gradebook.read_students_by_group(spark, f"{scratch}/groups", group).collect()] == [1]
    assert gradebook.read_students_by_group(spark, f"{scratch}/groups").count() == 2
    with open(f"{scratch}/products.csv", "w") as out:
        out.write("id,name,category,price\n1,Pen,Office,2.5\nx7,Ink,Office,3\n,Cap,Office,1\n")
    assert [r.product_id for r in read_extract_csv(spark, f"{scratch}/products.csv", "products").collect()] == [1]


def test_enrolment_is_stored(spark):
    tables = {
        "students": spark.createDataFrame([(4, "Old", "G1")], "student_id long, full_name string, group_number string"),
        "subjects": spark.createDataFrame([(1, "Math")], "subject_id long, subject_name string"),
        "grades": spark.createDataFrame([(9, 4, 1, 5, None)], "grade_id long, student_id long, subject_id long, grade int, created_at timestamp_ntz")}
    requests = spark.createDataFrame([(1, "New", "G1"), (2, "Bad", "G1")], "batch_key long, full_name string, group_number string")
    grades = spark.createDataFrame([(1, 1, 1, 4), (2, 1, 1, 9)], "batch_key long, item long, subject_id long, grade int")
    now = dt.datetime(2025, 9, 1)
    outcome, stored = gradebook.store_enrolment(tables, requests, grades, now)
    assert {(r.batch_key, r.status) for r in outcome.collect()} == {(1, "enrolled"), (2, "refused")}
    assert sorted(r.student_id for r in stored["students"].collect()) == [4, 5]
    assert {tuple(r) for r in stored["grades"].collect()} == {(9, 4, 1, 5, None), (10, 5, 1, 4, now)}


def test_changed_notes_keep_the_index_current(spark):
    schema = "note_id long, student_id long, note_text string, created_at timestamp_ntz"
    notes = search.with_search_vectors(spark.createDataFrame([(1, 1, "alpha beta", None), (2, 1, "gamma", None)], schema))
    changes = spark.createDataFrame([(1, 1, "delta", None), (3, 1, "beta", None)], schema)
    stored, post = search.store_changed_notes(notes, search.postings(notes), changes)
    assert {r.note_id: r.search_vector for r in stored.collect()} == {1: ["delta"], 2: ["gamma"], 3: ["beta"]}
    assert {tuple(r) for r in post.select("lexeme", "note_id").collect()} == {("delta", 1), ("gamma", 2), ("beta", 3)}


def test_refused_additions_are_stored(spark, small):
    devices = catalog.catalog_of(spark, small)
    additions = devices.where("pos < 6").withColumn("price", F.when(F.col("pos") > 2, F.col("price"))).withColumn("add_order", F.col("pos"))
    new, refused = catalog.store_additions(devices, additions)
    assert new.count() == devices.count() + 3
    assert [r.missing_fields for r in refused.collect()] == [["price"]] * 3


def test_balances_by_day(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    opened = spark.createDataFrame([("a", "regular", 10.0), ("b", "regular", 5.0), ("c", "savings", 7.0)], "account_number string, kind string, balance double")
    operations = [("a", 1, day[0]), ("a", 3, day[0]), ("a", 2, day[1]), ("b", 1, day[2]), ("b", 1, day[2]), ("x", 1, day[3])]
    journal = [("a", 1, 11.0), ("a", 2, 12.0), ("a", 3, 20.0), ("b", 1, 1.0), ("x", 1, None)]
    history = ledger.balance_history(
        spark.createDataFrame(journal, "account_number string, seq long, balance double"),
        spark.createDataFrame(operations, "account_number string, seq long, entered_at timestamp_ntz"), opened)
    assert {(r[0], r[1].day, r[2], r[3]) for r in history.collect()} == {("a", 1, 2, 20.0), ("a", 2, 1, 20.0), ("b", 3, 1, 1.0)}
    assert {(r[0].day, *r[1:]) for r in ledger.balance_by_day(history, opened).collect()} == {
        (1, "regular", 25.0, 1), (2, "regular", 25.0, 1), (3, "regular", 21.0, 1),
        (1, "savings", 7.0, 0), (2, "savings", 7.0, 0), (3, "savings", 7.0, 0)}
