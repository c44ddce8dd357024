"""Full-text search over notes: stored search vectors, a postings index, word search.

* ``search_vector`` is a stored column of notes: the sorted distinct stemmed
  words of ``note_text`` without stop words (see :mod:`tableworks.functions.text`).
* The postings table maps each lexeme to the notes containing it. It is
  written range-partitioned and sorted by lexeme, so a search reads only the
  row groups whose lexeme range covers the term (Parquet min/max pruning), and
  a very common lexeme spreads over several files instead of one task.
* A search normalises the term exactly like note texts, finds the notes whose
  vector holds every term lexeme, and joins them to their students.
* Inserted or edited notes get fresh vectors and postings; nothing else moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.text import search_vector
from tableworks.session import run_folder
from tableworks.sources.tables import read_table

DEFAULT_TERM = "информатика"


def with_search_vectors(notes: DataFrame, config: str = "russian") -> DataFrame:
    """Notes with the ``search_vector`` column filled from ``note_text``."""
    return notes.withColumn("search_vector", search_vector("note_text", config))


def postings(notes_with_vectors: DataFrame) -> DataFrame:
    """One (lexeme, note_id) row per distinct lexeme of each note's vector.

    Vectors are already distinct, so no shuffle is needed to de-duplicate.
    """
    return notes_with_vectors.select(F.explode("search_vector").alias("lexeme"), "note_id")


def write_postings(post: DataFrame, path: str) -> DataFrame:
    (post.repartitionByRange("lexeme", "note_id").sortWithinPartitions("lexeme", "note_id")
     .write.mode("errorifexists").parquet(path))
    return post.sparkSession.read.parquet(path)


def term_lexemes(spark: SparkSession, term: str, config: str = "russian") -> list[str]:
    """The lexemes of a search term, normalised by the same expressions as note texts."""
    row = spark.createDataFrame([(term,)], "term STRING").select(
        search_vector("term", config).alias("v")).first()
    return list(row.v or [])


def matching_note_ids(post: DataFrame, lexemes: Sequence[str]) -> DataFrame:
    """Note ids holding every lexeme, from the postings table."""
    return (post.where(F.col("lexeme").isin(list(lexemes)))
            .groupBy("note_id").agg(F.count_distinct("lexeme").alias("_tw_hits"))
            .where(F.col("_tw_hits") == len(lexemes)).select("note_id"))


def search_notes(notes_with_vectors: DataFrame, students: DataFrame, lexemes: Sequence[str],
                 post: DataFrame | None = None) -> DataFrame:
    """Notes whose vector holds every lexeme, with the author's name, newest first.

    Notes with NULL or unknown students drop out. An empty lexeme list (a term
    made only of stop words) matches nothing.
    """
    lexemes = list(lexemes)
    if not lexemes:
        found = notes_with_vectors.where(F.lit(False))
    elif post is not None:
        found = notes_with_vectors.join(matching_note_ids(post, lexemes), "note_id", "left_semi")
    else:
        # Stems only lose suffixes, so a note can hold a lexeme only if its folded text contains
        # it: this native pre-filter runs before the stemming UDF and drops most notes.
        folded = F.translate(F.lower(F.col("note_text")), "ё", "е")
        candidate = F.lit(True)
        for lexeme in lexemes:
            candidate = candidate & folded.contains(lexeme)
        wanted = F.array(*[F.lit(x) for x in lexemes])
        found = notes_with_vectors.where(candidate).where(
            F.size(F.array_except(wanted, F.col("search_vector"))) == 0)
    return (found.join(students.select("student_id", "full_name"), "student_id")
            .select("note_id", "full_name", "note_text", "created_at")
            .orderBy(F.desc_nulls_first("created_at"), "note_id"))


def refresh_search_vectors(stored: DataFrame, changes: DataFrame, config: str = "russian") -> DataFrame:
    """Apply inserted or edited notes: their vectors are recomputed, whatever was supplied."""
    fresh = with_search_vectors(changes.drop("search_vector"), config)
    kept = stored.join(changes.select("note_id"), "note_id", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def changes_since(stored: DataFrame, notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What happened to the notes since they were stored: new or edited ones, and the ids of deleted ones."""
    columns = [c for c in stored.columns if c != "search_vector"]
    held = stored.select("note_id", F.struct(*columns).alias("_tw_held"))
    now = notes.select("note_id", F.struct(*columns).alias("_tw_now"))
    both = now.join(held, "note_id", "full").where(~F.col("_tw_now").eqNullSafe(F.col("_tw_held")))
    return both.where("_tw_now is not null").select("_tw_now.*"), both.where("_tw_now is null").select("note_id")


def store_note_changes(stored: DataFrame, post: DataFrame, changes: DataFrame, deleted: DataFrame | None = None,
                       config: str = "russian") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write notes and word index after ``changes`` and deletions; returns both and what changed in the index.

    ``changes`` holds new and edited notes, ``deleted`` has note_ids; a note in both is replaced. Only touched notes are
    stemmed and compared: their old and new vectors give the (lexeme, note_id) pairs that the
    index gains ('added') or loses ('removed'). All other postings stay as they are.
    """
    spark = stored.sparkSession
    out = run_folder(spark, "notes_changed")
    with_search_vectors(changes.drop("search_vector"), config).select(*stored.columns).write.parquet(f"{out}/touched")
    fresh = spark.read.schema(stored.schema).parquet(f"{out}/touched")
    touched = fresh.select("note_id")
    if deleted is not None:
        touched = touched.union(deleted.select("note_id")).distinct()
    stored.join(touched, "note_id", "left_anti").unionByName(fresh).write.parquet(f"{out}/notes")

    before = stored.join(touched, "note_id", "left_semi").select("note_id", F.col("search_vector").alias("before"))
    none = F.array().cast("array<string>")
    both = before.join(fresh.select("note_id", "search_vector"), "note_id", "full").select(
        "note_id", F.coalesce("before", none).alias("before"), F.coalesce("search_vector", none).alias("after"))

    def pairs(held: str, missing: str, change: str) -> DataFrame:
        return both.select(F.explode(F.array_except(held, missing)).alias("lexeme"), "note_id", F.lit(change).alias("change"))

    pairs("after", "before", "added").unionByName(pairs("before", "after", "removed")).write.parquet(f"{out}/index_changes")
    changed = spark.read.schema("lexeme STRING, note_id BIGINT, change STRING").parquet(f"{out}/index_changes")
    kept = post.select("lexeme", "note_id").join(changed.where("change = 'removed'"), ["lexeme", "note_id"], "left_anti")
    added = changed.where("change = 'added'").select("lexeme", "note_id")
    return spark.read.parquet(f"{out}/notes"), write_postings(kept.unionByName(added), f"{out}/postings"), changed


def store_changed_notes(stored: DataFrame, post: DataFrame, changes: DataFrame,
                        config: str = "russian") -> tuple[DataFrame, DataFrame]:
    """Write the notes and the word index after ``changes``, and read both back."""
    notes, index, _ = store_note_changes(stored, post, changes, config=config)
    return notes, index


def refresh_postings(post: DataFrame, changed_notes: DataFrame) -> DataFrame:
    """Postings after notes were inserted or edited (``changed_notes`` carry fresh vectors)."""
    kept = post.join(changed_notes.select("note_id"), "note_id", "left_anti").select("lexeme", "note_id")
    return kept.unionByName(postings(changed_notes))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def note_search_vectors(spark: SparkSession, folder: str, config: str = "russian") -> DataFrame:
    """Store notes with their search vector; returns (note_id, search_vector)."""
    path = f"{run_folder(spark, 'notes_vectors')}/notes"
    with_search_vectors(read_table(spark, folder, "notes"), config).write.parquet(path)
    return spark.read.parquet(path).select("note_id", "search_vector")


def note_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the word index. Vectors are stored first: the range shuffle reads its input twice."""
    out = run_folder(spark, "note_postings")
    postings(with_search_vectors(read_table(spark, folder, "notes"))).write.parquet(f"{out}/unsorted")
    return write_postings(spark.read.parquet(f"{out}/unsorted"), f"{out}/postings")


def search_notes_job(spark: SparkSession, folder: str, term: str = DEFAULT_TERM,
                     config: str = "russian") -> DataFrame:
    notes = with_search_vectors(read_table(spark, folder, "notes"), config)
    return search_notes(notes, read_table(spark, folder, "students"), term_lexemes(spark, term, config))


def notes_search_build(spark: SparkSession, folder: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Backfill vectors, write notes and postings, bring in what changed meanwhile, and answer a search by the postings."""
    out = run_folder(spark, "notes_search")
    with_search_vectors(read_table(spark, folder, "notes")).write.parquet(f"{out}/notes")
    notes = spark.read.parquet(f"{out}/notes")
    post = write_postings(postings(notes), f"{out}/postings")
    changes, deleted = changes_since(notes, read_table(spark, folder, "notes"))
    if not (changes.isEmpty() and deleted.isEmpty()):
        notes, post, _ = store_note_changes(notes, post, changes, deleted)
    return search_notes(notes, read_table(spark, folder, "students"),
                        term_lexemes(spark, term), post=post)


# Reference SQL (DuckDB) for the 'simple' configuration, which needs no stemmer.
SIMPLE_SEARCH_VECTORS_SQL = r"""
SELECT note_id,
       CASE WHEN note_text IS NOT NULL THEN
         list_sort(list_distinct(list_transform(regexp_extract_all(note_text, '[\p{L}\p{N}]+'),
                                                lambda t: replace(lower(t), 'ё', 'е'))))
       END AS search_vector
FROM notes"""
