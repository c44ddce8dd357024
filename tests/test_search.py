"""Note search: tokenising, stemming goldens, postings and search with and without them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableworks.functions.russian_stem import stem
from tableworks.functions.text import search_vector
from tableworks.plans import search
from tableworks.sources.tables import read_table
from tests.oracle import assert_same_rows

# Known Snowball Russian stems.
STEMS = {
    "информатика": "информатик", "информатику": "информатик", "информатике": "информатик",
    "информатикой": "информатик", "важности": "важност", "важнейшие": "важн", "важное": "важн",
    "вагнера": "вагнер", "красивая": "красив", "студентами": "студент", "учились": "уч",
    "машинного": "машин", "сильный": "сильн", "бегала": "бега", "прочитав": "прочита",
}


@pytest.mark.parametrize("word,want", sorted(STEMS.items()))
def test_stem_goldens(word, want):
    assert stem(word) == want


def test_simple_vectors_match_reference_sql(spark, medium):
    notes = read_table(spark, medium, "notes")
    got = search.with_search_vectors(notes, "simple").select("note_id", "search_vector")
    assert_same_rows(got, medium, search.SIMPLE_SEARCH_VECTORS_SQL)


def test_vectors_fold_case_and_drop_stop_words(spark):
    # Made-up note texts for the test.
    df = spark.createDataFrame(
        [(1, "Студент ИЗУЧАЕТ информатику и Ёлки\tна семинаре 2024 Python!"), (2, ""), (3, None),
         (4, "и в на 🙂")], "note_id BIGINT, note_text STRING")
    got = {r.note_id: r.v for r in df.select("note_id", search_vector("note_text").alias("v")).collect()}
    assert got[1] == sorted(["2024", "python", "елк", "изуча", "информатик", "семинар", "студент"])
    assert got[2] == [] and got[3] is None and got[4] == []


def _notes(spark):
    notes = spark.createDataFrame(
        [(1, 1, "Студент любит информатику", dt.datetime(2024, 3, 1)),
         (2, 2, "Экзамен по ИНФОРМАТИКЕ", None),
         (3, 1, "Математика и физика", dt.datetime(2024, 3, 2)),
         (4, None, "Информатика без автора", dt.datetime(2024, 3, 3)),
         (5, 99, "информатикой занят", dt.datetime(2024, 3, 4)),
         (6, 2, "Информатика и математика", dt.datetime(2024, 3, 1))],
        "note_id BIGINT, student_id BIGINT, note_text STRING, created_at TIMESTAMP_NTZ")
    students = spark.createDataFrame([(1, "Ann", "G1"), (2, "Bob", "G1")],
                                     "student_id BIGINT, full_name STRING, group_number STRING")
    return search.with_search_vectors(notes), students


def test_search_with_and_without_postings(spark):
    notes, students = _notes(spark)
    lex = search.term_lexemes(spark, "Информатика")
    assert lex == ["информатик"]
    plain = [r.note_id for r in search.search_notes(notes, students, lex).collect()]
    assert plain == [2, 1, 6]    # NULL created_at first, then newest, ties by id
    indexed = search.search_notes(notes, students, lex, post=search.postings(notes))
    assert [r.note_id for r in indexed.collect()] == plain
    two = search.term_lexemes(spark, "информатика математика")
    assert [r.note_id for r in search.search_notes(notes, students, two).collect()] == [6]
    assert search.term_lexemes(spark, "и на") == []
    assert search.search_notes(notes, students, []).count() == 0


def test_refresh_recomputes_supplied_vectors(spark):
    notes, _ = _notes(spark)
    changes = spark.createDataFrame(
        [(1, 1, "СТУДЕНТ ЛЮБИТ ИНФОРМАТИКУ", dt.datetime(2024, 3, 1), []),
         (7, 1, "Новая заметка", None, ["stale"])],
        "note_id BIGINT, student_id BIGINT, note_text STRING, created_at TIMESTAMP_NTZ, "
        "search_vector ARRAY<STRING>")
    after = {r.note_id: r.search_vector for r in search.refresh_search_vectors(notes, changes).collect()}
    before = {r.note_id: r.search_vector for r in notes.collect()}
    assert after[1] == before[1] and after[7] == ["заметк", "нов"]
    post = search.refresh_postings(search.postings(notes), search.refresh_search_vectors(notes, changes)
                                   .where("note_id IN (1, 7)"))
    assert sorted(tuple(r) for r in post.collect()) == sorted(
        tuple(r) for r in search.postings(search.refresh_search_vectors(notes, changes)).collect())


def test_build_job_agrees_with_plain_search(spark, medium):
    built = search.notes_search_build(spark, medium)
    plain = search.search_notes_job(spark, medium)
    assert [tuple(r) for r in built.collect()] == [tuple(r) for r in plain.collect()]
    assert built.count() > 0


def test_index_changes_lead_to_a_full_rebuild(spark, small):
    notes = read_table(spark, small, "notes")
    stored = search.with_search_vectors(notes.where("note_id % 5 <> 0")).cache()
    old = search.postings(stored)
    edited = notes.where("note_id % 5 = 1").withColumn("note_text", F.concat("note_text", F.lit(" новая информатика")))
    emptied = notes.where("note_id % 5 = 2 and note_id % 2 = 0").withColumn("note_text", F.lit(None).cast("string"))
    changes = notes.where("note_id % 5 = 0").unionByName(edited).unionByName(emptied)
    gone = notes.where("note_id % 5 = 3").select("note_id").union(spark.range(-3, 0)).union(edited.select("note_id").limit(2))
    after, post, changed = search.store_note_changes(stored, old, changes, gone)
    expected = search.with_search_vectors(notes.where("note_id % 5 = 4 or (note_id % 5 = 2 and note_id % 2 <> 0)").unionByName(changes))

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(after.select("note_id", "note_text", "search_vector")) == rows(expected.select("note_id", "note_text", "search_vector"))
    assert rows(post.select("lexeme", "note_id")) == rows(search.postings(expected))
    moves = {change: set(map(tuple, changed.where(F.col("change") == change).select("lexeme", "note_id").collect()))
             for change in ("added", "removed")}
    before, now = set(rows(old)), set(rows(post.select("lexeme", "note_id")))
    assert moves == {"added": now - before, "removed": before - now}
    since, deleted = search.changes_since(after, notes.where("note_id <> 4"))
    assert {r.note_id for r in deleted.collect()} == {4}
    assert {r.note_id for r in since.collect()} == {r.note_id for r in notes.collect() if r.note_id % 5 in (1, 3) or (
        r.note_id % 10 == 2 and r.note_text is not None)} - {r.note_id for r in edited.where("note_text is null").collect()}
