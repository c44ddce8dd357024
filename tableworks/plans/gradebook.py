"""University gradebook: constraint checks, clean load, grade reports and table maintenance.

Five tables: ``students``, ``subjects``, ``grades``, ``attendance`` and
``notes``. Their declared rules (not null, unique keys and subject names,
maximum text lengths, grades 2..5, attendance statuses, foreign keys to
students and subjects) are checked as jobs, and reports run over the tables
as stored.

Per-student and per-subject reports aggregate grades by key *before* the
join to students or subjects, so the join sees one row per key and a
student or subject holding many grades is combined map-side. Rankings use
distributed dense numbering, never a single-partition window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.numbers import rounded_mean
from tableworks.operators import quality
from tableworks.operators.numbering import dense_positions, next_ids
from tableworks.session import run_folder
from tableworks.sources.tables import read_table

TABLES = ("students", "subjects", "grades", "attendance", "notes")
KEYS = {"students": "student_id", "subjects": "subject_id", "grades": "grade_id",
        "attendance": "attendance_id", "notes": "note_id"}
NOT_NULL = {
    "students": ["student_id", "full_name", "group_number"],
    "subjects": ["subject_id", "subject_name"],
    "grades": ["grade_id", "grade"],
    "attendance": ["attendance_id", "date_attended", "status"],
    "notes": ["note_id", "note_text"],
}
UNIQUE = {t: [k] for t, k in KEYS.items()} | {"subjects": ["subject_id", "subject_name"]}
MAX_LENGTH = {"students": {"full_name": 100, "group_number": 20},
              "subjects": {"subject_name": 100},
              "attendance": {"status": 10}}
GRADE_RANGE = (2, 5)
ATTENDANCE_STATUSES = ("present", "absent", "late")
# (child table, column, parent table, parent key)
FOREIGN_KEYS = [("grades", "student_id", "students", "student_id"),
                ("grades", "subject_id", "subjects", "subject_id"),
                ("attendance", "student_id", "students", "student_id"),
                ("notes", "student_id", "students", "student_id")]


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables(spark: SparkSession, folder: str, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


# ---------------------------------------------------------------------------
# Constraint checks
# ---------------------------------------------------------------------------


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(quality.null_violations(tables[t], t, KEYS[t], cols) for t, cols in NOT_NULL.items())


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(quality.unique_violations(tables[t], t, KEYS[t], cols) for t, cols in UNIQUE.items())


def max_length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(quality.length_violations(tables[t], t, KEYS[t], lim) for t, lim in MAX_LENGTH.items())


def grade_range_violations(grades: DataFrame) -> DataFrame:
    return quality.range_violations(grades, "grade", *GRADE_RANGE)


def attendance_status_violations(attendance: DataFrame) -> DataFrame:
    return quality.allowed_value_violations(attendance, "status", ATTENDANCE_STATUSES)


def foreign_key_violations(tables: dict[str, DataFrame],
                           parents: dict[str, DataFrame] | None = None) -> DataFrame:
    parents = parents or tables
    return union_all(quality.foreign_key_violations(tables[c], c, KEYS[c], col, parents[p], pk)
                  for c, col, p, pk in FOREIGN_KEYS)


def _rule(df: DataFrame, rule: str) -> DataFrame:
    return df.select("table_name", "row_id", "column_name", F.lit(rule).alias("rule"))


def row_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, length, range and allowed-value violations, one scan per table."""
    low, high = GRADE_RANGE
    parts = []
    for t in tables:
        tests = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL[t]]
        tests += [(c, "max_length", F.col(c).isNotNull() & (quality.char_length(c) > n))
                  for c, n in MAX_LENGTH.get(t, {}).items()]
        if t == "grades":
            tests.append(("grade", "range", F.col("grade").isNotNull() & ~F.col("grade").between(low, high)))
        if t == "attendance":
            tests.append(("status", "allowed_values", F.col("status").isNotNull()
                          & ~F.col("status").isin(list(ATTENDANCE_STATUSES))))
        hits = F.filter(F.array(*[F.when(test, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
                                  for c, r, test in tests]), lambda x: x.isNotNull())
        parts.append(tables[t].select(F.lit(t).alias("table_name"),
                                      F.col(KEYS[t]).cast("bigint").alias("row_id"), F.inline(hits)))
    return union_all(parts)


def own_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every rule that needs only the row's own table."""
    return row_rule_violations(tables).unionByName(_rule(unique_violations(tables), "unique"))


def clean_rows(tables: dict[str, DataFrame], name: str, violations: DataFrame) -> DataFrame:
    """Rows of ``name`` with a key and no violation."""
    ids = violations.where(F.col("table_name") == name).select(F.col("row_id").alias(KEYS[name]))
    return (tables[name].where(F.col(KEYS[name]).isNotNull())
            .join(ids, KEYS[name], "left_anti").select(*tables[name].columns))


def parent_key_violations(tables: dict[str, DataFrame], own: DataFrame) -> DataFrame:
    """Foreign-key violations against the parents left clean by ``own`` violations."""
    parents = {p: clean_rows(tables, p, own) for p in ("students", "subjects")}
    return _rule(foreign_key_violations(tables, parents), "foreign_key")


def quarantine_and_clean(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Violations of every declared rule, one row per (table, row, column, rule), and the
    clean rows of each table (one lazy plan).

    Foreign keys are checked against the clean parents, so children of a
    quarantined student or subject are quarantined too.
    """
    own = own_rule_violations(tables)
    quarantine = own.unionByName(parent_key_violations(tables, own)).distinct()
    return quarantine, {n: clean_rows(tables, n, quarantine) for n in TABLES}


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def _grade_totals(grades: DataFrame, key: str, with_range: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_grades"), F.sum("grade").alias("_tw_sum"),
            F.count("grade").alias("_tw_n")]
    if with_range:
        aggs += [F.min("grade").alias("min_grade"), F.max("grade").alias("max_grade")]
    return grades.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs).withColumn(
        "average_grade", rounded_mean(F.col("_tw_sum"), F.col("_tw_n")))


def student_avg_grades(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Per student: average grade (2 places, halves away from zero) and grade count."""
    totals = _grade_totals(grades, "student_id")
    return students.join(totals, "student_id", "left").select(
        "student_id", "full_name", "group_number", "average_grade",
        F.coalesce("total_grades", F.lit(0)).cast("bigint").alias("total_grades"))


def students_by_average(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Students ranked best first; students without grades come first of all."""
    avg = student_avg_grades(students, grades)
    return dense_positions(avg, [F.desc_nulls_first("average_grade"), F.asc("student_id")],
                           name="rank", start=1)


def register_average_view(students: DataFrame, grades: DataFrame,
                          name: str = "student_avg_grades") -> str:
    student_avg_grades(students, grades).createOrReplaceTempView(name)
    return name


def subject_stats(subjects: DataFrame, grades: DataFrame) -> DataFrame:
    """Per subject with grades: rounded average, min, max and count; best average first."""
    totals = _grade_totals(grades, "subject_id", with_range=True)
    return (subjects.join(totals, "subject_id").select(
        "subject_id", "subject_name", "average_grade", "min_grade", "max_grade", "total_grades")
        .orderBy(F.desc_nulls_first("average_grade"), "subject_id"))


def subject_average(subjects: DataFrame, grades: DataFrame, name: str) -> DataFrame:
    """Average and count for the subjects named exactly ``name`` that have grades."""
    chosen = subjects.where(F.col("subject_name") == F.lit(name))
    ids = chosen.select("subject_id")
    totals = _grade_totals(grades.join(ids, "subject_id", "left_semi"), "subject_id")
    return chosen.join(totals, "subject_id").select(
        "subject_id", "subject_name", "average_grade", "total_grades")


# ---------------------------------------------------------------------------
# Study groups
# ---------------------------------------------------------------------------


def group_members(students: DataFrame, anchor: int) -> DataFrame:
    """Students whose group equals the anchor's exactly, the anchor included."""
    groups = (students.where((F.col("student_id") == anchor) & F.col("group_number").isNotNull())
              .select("group_number").distinct())
    return students.join(groups, "group_number", "left_semi").select(*students.columns)


def _with_pos(df: DataFrame) -> DataFrame:
    # Applied to at most ``k`` rows, so the single-partition window stays small.
    return df.withColumn("pos", F.row_number().over(Window.orderBy("student_id")).cast("bigint"))


def group_peers_first_k(students: DataFrame, anchor: int, k: int = 5) -> DataFrame:
    """The ``k`` lowest-id students of the anchor's group, the anchor excluded."""
    peers = group_members(students, anchor).where(F.col("student_id") != anchor)
    return _with_pos(peers.orderBy("student_id").limit(k))


def group_neighbors(students: DataFrame, anchor: int, before: int = 2, after: int = 3) -> DataFrame:
    """The ``before`` nearest lower ids and ``after`` nearest higher ids in the anchor's group."""
    members = group_members(students, anchor)
    lower = members.where(F.col("student_id") < anchor).orderBy(F.desc("student_id")).limit(before)
    upper = members.where(F.col("student_id") > anchor).orderBy("student_id").limit(after)
    return _with_pos(lower.unionByName(upper))


# ---------------------------------------------------------------------------
# Maintenance: cascading deletes and enrolment
# ---------------------------------------------------------------------------


def delete_students(tables: dict[str, DataFrame], deleted_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove students and, cascading, their grades, attendance rows and notes.

    Child rows with a NULL or unknown student id survive.
    """
    ids = deleted_ids.select("student_id").distinct()
    return {name: tables[name].join(ids, "student_id", "left_anti").select(*tables[name].columns)
            for name in ("students", "grades", "attendance", "notes")}


def delete_subjects(tables: dict[str, DataFrame], subject_ids: Iterable[int]) -> dict[str, DataFrame]:
    """Remove subjects by id and, cascading, every grade in them."""
    gone = tables["subjects"].where(F.col("subject_id").isin(list(subject_ids))).select(
        "subject_id").distinct()
    return {name: tables[name].join(gone, "subject_id", "left_anti").select(*tables[name].columns)
            for name in ("subjects", "grades")}


def enroll_students(tables: dict[str, DataFrame], requests: DataFrame,
                    requested_grades: DataFrame, now: dt.datetime | None = None
                    ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add new students with their grades, each request all or nothing.

    ``requests``: ``batch_key, full_name, group_number``. ``requested_grades``:
    ``batch_key, item, subject_id, grade`` (``item`` orders a request's grades).
    A request is refused if its name or group is NULL or too long, or any of
    its grades is outside 2..5 or names an unknown subject. Accepted requests
    get student ids above the current largest, in ``batch_key`` order; their
    grades get new grade ids the same way and, unless the batch gives their creation
    times, the time ``now`` (by default that of the call). Returns the per-request outcome and
    the new ``students`` and ``grades`` tables.
    """
    subjects = tables["subjects"].select("subject_id").where(F.col("subject_id").isNotNull()).distinct()
    low, high = GRADE_RANGE
    checked = requested_grades.join(subjects.withColumn("_tw_known", F.lit(True)), "subject_id", "left")
    bad = (F.col("grade").isNull() | ~F.col("grade").between(low, high) | F.col("_tw_known").isNull())
    per_request = checked.groupBy("batch_key").agg(
        F.count(F.lit(1)).alias("_tw_grades"), F.count_if(bad).alias("_tw_bad"))
    limits = MAX_LENGTH["students"]
    ok_fields = (F.col("full_name").isNotNull() & F.col("group_number").isNotNull()
                 & (quality.char_length("full_name") <= limits["full_name"])
                 & (quality.char_length("group_number") <= limits["group_number"]))
    judged = requests.join(per_request, "batch_key", "left").withColumn(
        "_tw_ok", ok_fields & (F.coalesce("_tw_bad", F.lit(0)) == 0))
    accepted = next_ids(judged.where("_tw_ok"), tables["students"], "student_id", ["batch_key"])
    outcome = judged.where(~F.col("_tw_ok")).select(
        "batch_key", F.lit("refused").alias("status"), F.lit(None).cast("bigint").alias("student_id"),
        F.lit(0).cast("bigint").alias("grades_added")).unionByName(accepted.select(
            "batch_key", F.lit("enrolled").alias("status"), "student_id",
            F.coalesce("_tw_grades", F.lit(0)).cast("bigint").alias("grades_added")))
    new_grades = next_ids(
        requested_grades.join(accepted.select("batch_key", "student_id"), "batch_key"),
        tables["grades"], "grade_id", ["batch_key", "item"])
    students = tables["students"].unionByName(accepted.select(*tables["students"].columns))
    new_grades = apply_created_at(new_grades, now or dt.datetime.now())
    grades = tables["grades"].unionByName(new_grades.select(*tables["grades"].columns))
    return outcome, {"students": students, "grades": grades}


def store_enrolment(tables: dict[str, DataFrame], requests: DataFrame, requested_grades: DataFrame,
                    now: dt.datetime | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """:func:`enroll_students` with the outcome and both new tables written, and read back."""
    outcome, changed = enroll_students(tables, requests, requested_grades, now)
    spark = requests.sparkSession
    out = run_folder(spark, "enrolment")
    for name, table in {"outcome": outcome, **changed}.items():
        table.write.parquet(f"{out}/{name}")
    return (spark.read.parquet(f"{out}/outcome"),
            {name: spark.read.parquet(f"{out}/{name}") for name in changed})


def apply_created_at(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Fill an omitted ``created_at`` with one insert timestamp for the whole batch."""
    return quality.apply_defaults(rows, {"created_at": F.lit(now).cast("timestamp_ntz")})


# ---------------------------------------------------------------------------
# Storage layouts
# ---------------------------------------------------------------------------


def group_key(group: F.Column) -> F.Column:
    """Directory-safe key of a group name of any length: the hash of its UTF-8 bytes, prefixed."""
    return F.concat(F.lit("g"), F.sha2(F.encode(group, "UTF-8"), 256))


def write_students_by_group(students: DataFrame, path: str) -> None:
    """Lay out students in one directory per exact group value.

    Rows are range-partitioned on (group, id) first, so every write task
    holds few groups and a very large group is split across tasks.
    """
    keyed = students.withColumn("group_key", group_key(F.col("group_number")))
    (keyed.repartitionByRange("group_key", "student_id")
     .write.partitionBy("group_key").mode("errorifexists").parquet(path))


def read_students_by_group(spark: SparkSession, path: str, group: str | None = None) -> DataFrame:
    """Read the group layout whole, or only the directory of one group."""
    df = spark.read.schema("student_id BIGINT, full_name STRING, group_number STRING, "
                           "group_key STRING").parquet(path)
    if group is not None:
        df = df.where((F.col("group_key") == group_key(F.lit(group))) & (F.col("group_number") == group))
    return df.drop("group_key")


def write_grades_by_student(grades: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store grades bucketed and sorted by student id, one file per bucket; returns the stored table.

    Shuffles deal rows by the same hash as buckets, so each task holds just one bucket.
    """
    (grades.repartition(buckets, "student_id").write.bucketBy(buckets, "student_id").sortBy("student_id")
     .option("path", path).mode("errorifexists").saveAsTable(table))
    return grades.sparkSession.table(table)


def student_grade_totals(stored: DataFrame) -> DataFrame:
    """Per-student totals; on the bucketed table this needs no shuffle."""
    t = _grade_totals(stored, "student_id")
    return t.select("student_id", "total_grades", F.col("_tw_sum").cast("bigint").alias("grade_sum"),
                    "average_grade")


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------

DEFAULT_ANCHOR = 3
DEFAULT_SUBJECT = "Линейная алгебра"
DEFAULT_GROUP = "Группа 102"
DEFAULT_SUBJECT_IDS = (1, 35, 999)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return not_null_violations(load_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return unique_violations(load_tables(spark, folder))


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    return max_length_violations(load_tables(spark, folder, ("students", "subjects", "attendance")))


def check_grade_range(spark: SparkSession, folder: str) -> DataFrame:
    return grade_range_violations(read_table(spark, folder, "grades"))


def check_attendance_status(spark: SparkSession, folder: str) -> DataFrame:
    return attendance_status_violations(read_table(spark, folder, "attendance"))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return foreign_key_violations(load_tables(spark, folder))


def gradebook_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every rule, write the clean tables (notes with search vectors) and the quarantine.

    The violations are written once and read back, so the five clean tables
    reuse them instead of re-running every check. Everything is stored in ``out``, a new folder.
    """
    from tableworks.plans.search import with_search_vectors

    tables = load_tables(spark, folder)
    out = out or run_folder(spark, "gradebook")
    own_rule_violations(tables).write.parquet(f"{out}/own_violations")
    own = spark.read.parquet(f"{out}/own_violations")
    own.unionByName(parent_key_violations(tables, own)).distinct().write.parquet(f"{out}/quarantine")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    for name in TABLES:
        clean = clean_rows(tables, name, quarantine)
        if name == "notes":
            clean = with_search_vectors(clean)
        clean.write.parquet(f"{out}/{name}")
    return quarantine


def student_avg_grades_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("students", "grades"))
    return spark.table(register_average_view(t["students"], t["grades"]))


def students_by_average_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("students", "grades"))
    return students_by_average(t["students"], t["grades"])


def student_average_lookup(spark: SparkSession, folder: str, student_id: int = DEFAULT_ANCHOR) -> DataFrame:
    t = load_tables(spark, folder, ("students", "grades"))
    view = register_average_view(t["students"], t["grades"])
    return spark.table(view).where(F.col("student_id") == student_id)


def subject_average_job(spark: SparkSession, folder: str, name: str = DEFAULT_SUBJECT) -> DataFrame:
    t = load_tables(spark, folder, ("subjects", "grades"))
    return subject_average(t["subjects"], t["grades"], name)


def subject_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("subjects", "grades"))
    return subject_stats(t["subjects"], t["grades"])


def group_members_job(spark: SparkSession, folder: str, anchor: int = DEFAULT_ANCHOR) -> DataFrame:
    return group_members(read_table(spark, folder, "students"), anchor)


def group_peers_first_k_job(spark: SparkSession, folder: str, anchor: int = DEFAULT_ANCHOR,
                            k: int = 5) -> DataFrame:
    return group_peers_first_k(read_table(spark, folder, "students"), anchor, k)


def group_neighbors_job(spark: SparkSession, folder: str, anchor: int = DEFAULT_ANCHOR) -> DataFrame:
    return group_neighbors(read_table(spark, folder, "students"), anchor)


def _write_and_count(spark: SparkSession, job: str, before: dict[str, DataFrame],
                     after: dict[str, DataFrame], order: Iterable[str]) -> DataFrame:
    out = run_folder(spark, job)
    rows = []
    for name in order:
        after[name].write.mode("errorifexists").parquet(f"{out}/{name}")
        remaining = spark.read.parquet(f"{out}/{name}").count()
        rows.append((name, before[name].count() - remaining, remaining))
    return spark.createDataFrame(rows, "table_name STRING, rows_deleted BIGINT, rows_remaining BIGINT")


def delete_students_cascade(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Delete the students of ``group`` with their grades, attendance and notes."""
    t = load_tables(spark, folder, ("students", "grades", "attendance", "notes"))
    deleted = t["students"].where(F.col("group_number") == group).select("student_id")
    return _write_and_count(spark, "delete_students", t, delete_students(t, deleted),
                            ("students", "grades", "attendance", "notes"))


def delete_subjects_cascade(spark: SparkSession, folder: str,
                            subject_ids: Iterable[int] = DEFAULT_SUBJECT_IDS) -> DataFrame:
    t = load_tables(spark, folder, ("subjects", "grades"))
    return _write_and_count(spark, "delete_subjects", t, delete_subjects(t, subject_ids),
                            ("subjects", "grades"))


def students_partitioned_by_group(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'students_by_group')}/students"
    write_students_by_group(read_table(spark, folder, "students"), path)
    return read_students_by_group(spark, path)


def grades_bucketed_by_student(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "grades_by_student")
    table = "grades_by_student_" + out.rsplit("/", 1)[-1]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = write_grades_by_student(read_table(spark, folder, "grades"), table, f"{out}/grades", n)
    return student_grade_totals(stored)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_ROUND2 = ("CAST(CASE WHEN count(grade) > 0 THEN CAST(sign(sum(grade)) * "
           "((200 * abs(sum(grade)) + count(grade)) // (2 * count(grade))) AS DOUBLE) / 100 END "
           "AS DECIMAL(10,2))")

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {KEYS[t]} AS row_id, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t, cols in NOT_NULL.items() for c in cols)
CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {KEYS[t]} AS row_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value "
    f"FROM {t} WHERE {c} IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for t, cols in UNIQUE.items() for c in cols)
CHECK_MAX_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {KEYS[t]} AS row_id, '{c}' AS column_name, "
    f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length FROM {t} WHERE length(rtrim({c}, ' ')) > {n}"
    for t, lim in MAX_LENGTH.items() for c, n in lim.items())
CHECK_GRADE_RANGE_SQL = "SELECT * FROM grades WHERE grade IS NOT NULL AND (grade < 2 OR grade > 5)"
CHECK_ATTENDANCE_STATUS_SQL = ("SELECT * FROM attendance WHERE status IS NOT NULL "
                               "AND status NOT IN ('present', 'absent', 'late')")
CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, {KEYS[c]} AS row_id, '{col}' AS column_name, {col} AS missing_key "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, col, p, pk in FOREIGN_KEYS)
STUDENT_AVG_GRADES_SQL = f"""
SELECT s.student_id, s.full_name, s.group_number, g.average_grade, coalesce(g.total_grades, 0) AS total_grades
FROM students s LEFT JOIN (
  SELECT student_id, {_ROUND2} AS average_grade, count(*) AS total_grades
  FROM grades WHERE student_id IS NOT NULL GROUP BY student_id) g ON s.student_id = g.student_id"""
STUDENTS_BY_AVERAGE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY average_grade DESC NULLS FIRST, student_id) AS rank
FROM ({STUDENT_AVG_GRADES_SQL})"""
STUDENT_AVERAGE_LOOKUP_SQL = f"SELECT * FROM ({STUDENT_AVG_GRADES_SQL}) WHERE student_id = {DEFAULT_ANCHOR}"
SUBJECT_STATS_SQL = f"""
SELECT s.subject_id, s.subject_name, g.average_grade, g.min_grade, g.max_grade, g.total_grades
FROM subjects s JOIN (
  SELECT subject_id, {_ROUND2} AS average_grade, min(grade) AS min_grade, max(grade) AS max_grade,
         count(*) AS total_grades
  FROM grades WHERE subject_id IS NOT NULL GROUP BY subject_id) g ON s.subject_id = g.subject_id
ORDER BY g.average_grade DESC NULLS FIRST, s.subject_id"""
SUBJECT_AVERAGE_SQL = f"""
SELECT s.subject_id, s.subject_name, g.average_grade, g.total_grades
FROM subjects s JOIN (
  SELECT subject_id, {_ROUND2} AS average_grade, count(*) AS total_grades
  FROM grades GROUP BY subject_id) g ON s.subject_id = g.subject_id
WHERE s.subject_name = '{DEFAULT_SUBJECT}'"""
_MEMBERS_SQL = f"""
SELECT * FROM students WHERE group_number IN (
  SELECT group_number FROM students WHERE student_id = {DEFAULT_ANCHOR} AND group_number IS NOT NULL)"""
GROUP_MEMBERS_SQL = _MEMBERS_SQL
GROUP_PEERS_FIRST_K_SQL = f"""
SELECT *, row_number() OVER (ORDER BY student_id) AS pos FROM (
  SELECT * FROM ({_MEMBERS_SQL}) WHERE student_id <> {DEFAULT_ANCHOR} ORDER BY student_id LIMIT 5)"""
GROUP_NEIGHBORS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY student_id) AS pos FROM (
  (SELECT * FROM ({_MEMBERS_SQL}) WHERE student_id < {DEFAULT_ANCHOR} ORDER BY student_id DESC LIMIT 2)
  UNION ALL
  (SELECT * FROM ({_MEMBERS_SQL}) WHERE student_id > {DEFAULT_ANCHOR} ORDER BY student_id LIMIT 3))"""
STUDENTS_PARTITIONED_BY_GROUP_SQL = "SELECT * FROM students"
GRADES_BUCKETED_BY_STUDENT_SQL = f"""
SELECT student_id, count(*) AS total_grades, sum(grade) AS grade_sum, {_ROUND2} AS average_grade
FROM grades WHERE student_id IS NOT NULL GROUP BY student_id"""
DELETE_STUDENTS_CASCADE_SQL = f"""
WITH gone AS (SELECT DISTINCT student_id FROM students WHERE group_number = '{DEFAULT_GROUP}'),
counts AS (
  SELECT 'students' AS table_name, count(*) FILTER (WHERE student_id IN (SELECT student_id FROM gone)) AS d,
         count(*) AS n FROM students
  UNION ALL SELECT 'grades', count(*) FILTER (WHERE student_id IN (SELECT student_id FROM gone)), count(*) FROM grades
  UNION ALL SELECT 'attendance', count(*) FILTER (WHERE student_id IN (SELECT student_id FROM gone)), count(*)
            FROM attendance
  UNION ALL SELECT 'notes', count(*) FILTER (WHERE student_id IN (SELECT student_id FROM gone)), count(*) FROM notes)
SELECT table_name, d AS rows_deleted, n - d AS rows_remaining FROM counts"""
DELETE_SUBJECTS_CASCADE_SQL = f"""
WITH gone AS (SELECT DISTINCT subject_id FROM subjects WHERE subject_id IN {DEFAULT_SUBJECT_IDS}),
counts AS (
  SELECT 'subjects' AS table_name, count(*) FILTER (WHERE subject_id IN (SELECT subject_id FROM gone)) AS d,
         count(*) AS n FROM subjects
  UNION ALL SELECT 'grades', count(*) FILTER (WHERE subject_id IN (SELECT subject_id FROM gone)), count(*) FROM grades)
SELECT table_name, d AS rows_deleted, n - d AS rows_remaining FROM counts"""
