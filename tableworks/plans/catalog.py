"""Device catalog: an ordered list of smartphones and laptops kept as text lines.

The list is a DataFrame with an explicit ``pos`` (0-based list position).
Every operation that changes order or membership renumbers ``pos`` with
distributed dense numbering; sorts are stable because the old ``pos`` is the
last sort key. Single-device answers (top memory phone) are top-1 queries,
which Spark computes per partition and merges, never a full sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.numbering import dense_positions
from tableworks.session import run_folder
from tableworks.sources import device_text
from tableworks.sources.device_text import DEVICE_COLUMNS
from tableworks.sources.tables import read_table

DEFAULT_THRESHOLD = 910.0
DEFAULT_INCHES = 15.0
DEFAULT_KIND = "Laptop"
DEFAULT_OS = "Andra"
DEFAULT_APP = "Player"


def devices_above_price(catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return catalog.where(F.col("price") > threshold).orderBy("pos")


def devices_of_kind(catalog: DataFrame, kind: str) -> DataFrame:
    return catalog.where(F.col("kind") == kind)


def phones_by_os(catalog: DataFrame, os: str) -> DataFrame:
    return catalog.where((F.col("kind") == "Smartphone") & (F.col("os") == os))


def devices_with_app(catalog: DataFrame, app: str) -> DataFrame:
    return catalog.where(F.array_contains("apps", app))


def count_large_laptops(catalog: DataFrame, inches: float = DEFAULT_INCHES) -> DataFrame:
    return catalog.agg(F.count_if((F.col("kind") == "Laptop") & (F.col("screen_size") > inches))
                       .cast("bigint").alias("large_laptops"))


def max_memory_phone(catalog: DataFrame) -> DataFrame:
    """The smartphone with most memory; the lowest position wins ties."""
    return devices_of_kind(catalog, "Smartphone").orderBy(F.desc("memory"), "pos").limit(1)


def cheapest_max_memory_phone(catalog: DataFrame) -> DataFrame:
    """Among smartphones with most memory, the cheapest; the lowest position wins ties."""
    return devices_of_kind(catalog, "Smartphone").orderBy(F.desc("memory"), "price", "pos").limit(1)


def _resort(catalog: DataFrame, *order) -> DataFrame:
    moved = catalog.withColumnRenamed("pos", "old_pos")
    return dense_positions(moved, [*order, F.asc("old_pos")]).select("pos", "old_pos", *DEVICE_COLUMNS[1:])


def sort_by_price(catalog: DataFrame) -> DataFrame:
    """Stable sort by ascending price; ``old_pos`` keeps the position before."""
    return _resort(catalog, F.asc("price"))


def sort_by_brand_price(catalog: DataFrame) -> DataFrame:
    """Stable sort by brand (code point order), then price descending."""
    return _resort(catalog, F.asc("brand"), F.desc("price"))


def append_catalog(catalog: DataFrame, loaded: DataFrame) -> DataFrame:
    """Append ``loaded`` after ``catalog``: its device at pos p moves to N + p."""
    n = catalog.select(F.count(F.lit(1))).scalar()
    return catalog.unionByName(loaded.withColumn("pos", F.col("pos") + n))


def edit_devices(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``edits`` (pos, price, model, app), one per position.

    Price and model are replaced and the app appended, even if already there.
    Edits at positions outside the list do nothing.
    """
    e = edits.select("pos", F.col("price").alias("_tw_price"), F.col("model").alias("_tw_model"),
                     F.col("app").alias("_tw_app"), F.lit(True).alias("_tw_hit"))
    hit = F.col("_tw_hit").isNotNull()
    return catalog.join(e, "pos", "left").select(
        "pos", "kind", "brand",
        F.when(hit, F.col("_tw_model")).otherwise(F.col("model")).alias("model"),
        F.when(hit, F.col("_tw_price")).otherwise(F.col("price")).alias("price"),
        F.when(hit, F.array_append("apps", F.col("_tw_app"))).otherwise(F.col("apps")).alias("apps"),
        "os", "memory", "screen_size", "battery").select(*DEVICE_COLUMNS)


def delete_devices(catalog: DataFrame, positions: DataFrame) -> DataFrame:
    """Remove devices at ``positions`` (pos before deleting); later ones move up."""
    kept = catalog.join(positions.select("pos").distinct(), "pos", "left_anti")
    return _resort(kept)


def add_devices(catalog: DataFrame, additions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append valid ``additions`` (device columns plus ``add_order``) at the end.

    Valid: brand, model and price present, and the fields of its kind
    (os and memory for a Smartphone, screen_size and battery for a Laptop).
    Returns (new list, refused additions).
    """
    phone = F.col("kind") == "Smartphone"
    laptop = F.col("kind") == "Laptop"
    valid = (F.col("brand").isNotNull() & F.col("model").isNotNull() & F.col("price").isNotNull()
             & ((phone & F.col("os").isNotNull() & F.col("memory").isNotNull())
                | (laptop & F.col("screen_size").isNotNull() & F.col("battery").isNotNull())))
    flagged = additions.withColumn("_tw_ok", F.coalesce(valid, F.lit(False)))
    n = catalog.select(F.count(F.lit(1))).scalar()
    placed = dense_positions(flagged.where("_tw_ok").drop("pos", "_tw_ok"), ["add_order"],
                             name="_tw_rank")
    appended = placed.withColumn("pos", F.col("_tw_rank") + n).select(*DEVICE_COLUMNS)
    return catalog.unionByName(appended), flagged.where(~F.col("_tw_ok")).drop("_tw_ok")


def missing_fields(device: DataFrame) -> DataFrame:
    """Add ``missing_fields``: the required fields of each device's kind that are NULL."""
    of_kind = {"os": "Smartphone", "memory": "Smartphone", "screen_size": "Laptop", "battery": "Laptop"}
    names = [F.when(F.col(c).isNull() & ((F.col("kind") == of_kind[c]) if c in of_kind else F.lit(True)), F.lit(c))
             for c in ("brand", "model", "price", *of_kind)]
    return device.withColumn("missing_fields", F.array_compact(F.array(*names)))


def store_additions(catalog: DataFrame, additions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`add_devices` with the new list and the refused additions written, and read back.

    Refused additions carry their ``missing_fields``.
    """
    spark = catalog.sparkSession
    out = run_folder(spark, "catalog_additions")
    devices, refused = add_devices(catalog, additions)
    devices.write.parquet(f"{out}/devices")
    missing_fields(refused).write.parquet(f"{out}/refused")
    return spark.read.parquet(f"{out}/devices"), spark.read.parquet(f"{out}/refused")


def catalog_report(catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   inches: float = DEFAULT_INCHES) -> DataFrame:
    """The fixed catalog report, one section after another.

    Sections, in the catalog's own order: ``max_memory_phone``,
    ``large_laptops``, ``sorted_by_price`` (the list stays re-sorted from here),
    ``above_price``, ``cheapest_max_memory_phone`` and ``sorted_by_brand_price``.
    ``position`` is the row's place inside its section.
    """
    by_price = sort_by_price(catalog).drop("old_pos")
    by_brand = sort_by_brand_price(by_price).drop("old_pos")

    def section(name: str, df: DataFrame, position) -> DataFrame:
        return df.select(F.lit(name).alias("section"), position.cast("bigint").alias("position"),
                         *[F.col(c) for c in DEVICE_COLUMNS],
                         F.lit(None).cast("bigint").alias("large_laptops"))

    large = count_large_laptops(catalog, inches).select(
        F.lit("large_laptops").alias("section"), F.lit(0).cast("bigint").alias("position"),
        *[F.lit(None).cast(t).alias(c) for c, t in catalog.dtypes], "large_laptops")
    parts = [
        section("max_memory_phone", max_memory_phone(catalog), F.lit(0)),
        large,
        section("sorted_by_price", by_price, F.col("pos")),
        section("above_price", devices_above_price(by_price, threshold), F.col("pos")),
        section("cheapest_max_memory_phone", cheapest_max_memory_phone(by_price), F.lit(0)),
        section("sorted_by_brand_price", by_brand, F.col("pos")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def catalog_of(spark: SparkSession, folder: str) -> DataFrame:
    return device_text.load_catalog(read_table(spark, folder, "device_lines"))[0]


def device_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the catalog lines; write the catalog and the quarantined lines."""
    catalog, rejects = device_text.load_catalog(read_table(spark, folder, "device_lines"))
    out = run_folder(spark, "device_catalog")
    rejects.write.parquet(f"{out}/rejects")
    catalog.write.parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def device_catalog_save(spark: SparkSession, folder: str, layout: str = "params_first",
                        target: str | None = None) -> DataFrame:
    """Write the catalog as text in ``layout`` to ``target``, replacing what is there; returns (pos, line)."""
    lines, refused = device_text.format_device_lines(catalog_of(spark, folder), layout)
    out = run_folder(spark, "device_catalog_save")
    lines.write.parquet(f"{out}/lines")
    refused.write.parquet(f"{out}/refused")
    saved = spark.read.parquet(f"{out}/lines")
    device_text.replace_lines(saved, target or f"{out}/devices.txt")
    return saved


def device_catalog_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Load, save in the default layout, reload; fails if the reload differs.

    Devices that can't be saved are written to ``refused`` and left out of the comparison.
    """
    out = run_folder(spark, "device_catalog_roundtrip")
    first, rejects = device_text.load_catalog(read_table(spark, folder, "device_lines"))
    first.write.parquet(f"{out}/first")
    first = spark.read.parquet(f"{out}/first")
    rejects.write.parquet(f"{out}/rejects")
    lines, refused = device_text.format_device_lines(first)
    device_text.write_lines(lines, f"{out}/devices.txt")
    again, again_rejects = device_text.load_catalog(device_text.read_lines(spark, f"{out}/devices.txt"))
    again.write.parquet(f"{out}/reloaded")
    again = spark.read.parquet(f"{out}/reloaded")
    if not refused.isEmpty():
        refused.write.parquet(f"{out}/refused")
        first = delete_devices(first, refused).drop("old_pos")
    if not _differences(first, again).isEmpty():
        raise ValueError(f"catalog did not round-trip; see {out}")
    return again


def _differences(one: DataFrame, other: DataFrame) -> DataFrame:
    """Positions at which two lists differ."""
    a, b = (x.select("pos", F.struct(*DEVICE_COLUMNS).alias(name)) for x, name in ((one, "a"), (other, "b")))
    return a.join(b, "pos", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("pos")


def device_catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_report(catalog_of(spark, folder))


def append_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = catalog_of(spark, folder)
    return append_catalog(catalog, catalog_of(spark, folder))


def _chosen(spark: SparkSession, folder: str, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``choose`` keeps of the catalog. Only these devices get their list positions."""
    devices = device_text.devices_by_line(read_table(spark, folder, "device_lines"))
    return device_text.with_list_positions(choose(devices), devices)


def devices_above_price_job(spark: SparkSession, folder: str,
                            threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return _chosen(spark, folder, lambda devices: devices.where(F.col("price") > threshold)).orderBy("pos")


def devices_of_kind_job(spark: SparkSession, folder: str, kind: str = DEFAULT_KIND) -> DataFrame:
    return _chosen(spark, folder, lambda devices: devices_of_kind(devices, kind))


def phones_by_os_job(spark: SparkSession, folder: str, os: str = DEFAULT_OS) -> DataFrame:
    return _chosen(spark, folder, lambda devices: phones_by_os(devices, os))


def devices_with_app_job(spark: SparkSession, folder: str, app: str = DEFAULT_APP) -> DataFrame:
    return _chosen(spark, folder, lambda devices: devices_with_app(devices, app))


def count_large_laptops_job(spark: SparkSession, folder: str, inches: float = DEFAULT_INCHES) -> DataFrame:
    return count_large_laptops(device_text.devices_by_line(read_table(spark, folder, "device_lines")), inches)


def _one_device(spark: SparkSession, folder: str, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``find`` picks from the catalog, with its list position counted from the lines before it."""
    devices = device_text.devices_by_line(read_table(spark, folder, "device_lines"))
    found = find(devices)
    before = devices.where(F.col("pos") < found.select("pos").scalar()).select(F.count(F.lit(1))).scalar()
    return found.withColumn("pos", before)


def max_memory_phone_job(spark: SparkSession, folder: str) -> DataFrame:
    return _one_device(spark, folder, max_memory_phone)


def cheapest_max_memory_phone_job(spark: SparkSession, folder: str) -> DataFrame:
    return _one_device(spark, folder, cheapest_max_memory_phone)


def _write_sorted(spark: SparkSession, sorted_list: DataFrame, job: str) -> DataFrame:
    path = f"{run_folder(spark, job)}/catalog"
    sorted_list.write.parquet(path)
    return spark.read.parquet(path)


def sort_devices_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sort by price; the written list replaces the current one for later edits."""
    return _write_sorted(spark, sort_by_price(catalog_of(spark, folder)), "catalog_by_price")


def sort_devices_by_brand_price(spark: SparkSession, folder: str) -> DataFrame:
    return _write_sorted(spark, sort_by_brand_price(catalog_of(spark, folder)), "catalog_by_brand")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_CATALOG_CTE = r"""
fields AS (
  SELECT line_no, string_split(line, ';') AS f FROM device_lines
),
raw AS (
  SELECT line_no, f[1] AS kind, f[2] AS brand, f[3] AS model, f[4] AS price_t, f[5] AS params,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[6:], ';') END AS apps_t
  FROM fields WHERE f[1] IN ('Smartphone', 'Laptop')
),
split AS (
  SELECT *, CASE WHEN strpos(params, '-') > 0 THEN substr(params, 1, strpos(params, '-') - 1)
                 ELSE params END AS l,
            CASE WHEN strpos(params, '-') > 0 THEN substr(params, strpos(params, '-') + 1) END AS r,
            string_split(apps_t, '|') AS a
  FROM raw
),
typed AS (
  SELECT line_no, kind, brand, model, CAST(price_t AS DOUBLE) AS price,
         CASE WHEN apps_t IS NULL OR apps_t = '' THEN []::VARCHAR[]
              WHEN a[len(a)] = '' THEN list_slice(a, 1, len(a) - 1) ELSE a END AS apps,
         CASE WHEN kind = 'Smartphone' THEN l END AS os,
         CASE WHEN kind = 'Smartphone' THEN CAST(r AS INTEGER) END AS memory,
         CASE WHEN kind = 'Laptop' THEN CAST(l AS DOUBLE) END AS screen_size,
         CASE WHEN kind = 'Laptop' THEN CAST(r AS INTEGER) END AS battery
  FROM split
  WHERE coalesce(regexp_full_match(price_t, '[0-9]+(\.[0-9]+)?'), false)
    AND coalesce(regexp_full_match(r, '[0-9]+'), false) AND try_cast(r AS INTEGER) IS NOT NULL
    AND (kind = 'Smartphone' OR coalesce(regexp_full_match(l, '[0-9]+(\.[0-9]+)?'), false))
),
catalog AS (
  SELECT row_number() OVER (ORDER BY line_no) - 1 AS pos, kind, brand, model, price, apps, os, memory,
         screen_size, battery
  FROM typed
)"""

DEVICE_CATALOG_LOAD_SQL = f"WITH {_CATALOG_CTE} SELECT * FROM catalog"
APPEND_CATALOG_SQL = (f"WITH {_CATALOG_CTE} SELECT * FROM catalog UNION ALL "
                      f"SELECT pos + (SELECT count(*) FROM catalog), kind, brand, model, price, apps, os, "
                      f"memory, screen_size, battery FROM catalog")
DEVICES_ABOVE_PRICE_SQL = f"WITH {_CATALOG_CTE} SELECT * FROM catalog WHERE price > {DEFAULT_THRESHOLD}"
DEVICES_OF_KIND_SQL = f"WITH {_CATALOG_CTE} SELECT * FROM catalog WHERE kind = '{DEFAULT_KIND}'"
PHONES_BY_OS_SQL = (f"WITH {_CATALOG_CTE} SELECT * FROM catalog "
                    f"WHERE kind = 'Smartphone' AND os = '{DEFAULT_OS}'")
DEVICES_WITH_APP_SQL = (f"WITH {_CATALOG_CTE} SELECT * FROM catalog "
                        f"WHERE list_contains(apps, '{DEFAULT_APP}')")
COUNT_LARGE_LAPTOPS_SQL = (f"WITH {_CATALOG_CTE} SELECT count(*) FILTER "
                           f"(WHERE kind = 'Laptop' AND screen_size > {DEFAULT_INCHES}) AS large_laptops "
                           f"FROM catalog")
MAX_MEMORY_PHONE_SQL = (f"WITH {_CATALOG_CTE} SELECT * FROM catalog WHERE kind = 'Smartphone' "
                        f"ORDER BY memory DESC, pos LIMIT 1")
CHEAPEST_MAX_MEMORY_PHONE_SQL = (f"WITH {_CATALOG_CTE} SELECT * FROM catalog WHERE kind = 'Smartphone' "
                                 f"ORDER BY memory DESC, price, pos LIMIT 1")
SORT_DEVICES_BY_PRICE_SQL = f"""WITH {_CATALOG_CTE}
SELECT row_number() OVER (ORDER BY price, pos) - 1 AS pos, pos AS old_pos, kind, brand, model, price, apps,
       os, memory, screen_size, battery FROM catalog"""
SORT_DEVICES_BY_BRAND_PRICE_SQL = f"""WITH {_CATALOG_CTE}
SELECT row_number() OVER (ORDER BY brand COLLATE "C", price DESC, pos) - 1 AS pos, pos AS old_pos, kind,
       brand, model, price, apps, os, memory, screen_size, battery FROM catalog"""
DEVICE_CATALOG_SAVE_SQL = rf"""WITH {_CATALOG_CTE},
texts AS (
  SELECT pos, kind, brand, model, os, apps,
         regexp_replace(CAST(price AS VARCHAR), '\.0$', '') AS price_t,
         CASE WHEN kind = 'Smartphone' THEN os || '-' || CAST(memory AS VARCHAR)
              ELSE regexp_replace(CAST(screen_size AS VARCHAR), '\.0$', '') || '-' || CAST(battery AS VARCHAR)
         END AS params_t,
         array_to_string(apps, '|') || CASE WHEN len(apps) > 0 AND apps[len(apps)] = '' THEN '|' ELSE '' END
           AS apps_t
  FROM catalog)
SELECT pos, concat_ws(';', kind, brand, model, price_t, params_t, apps_t) AS line
FROM texts
WHERE NOT regexp_matches(kind || brand || model || coalesce(os, ''), '[;|\r\n]')
  AND NOT coalesce(list_bool_or(list_transform(apps, lambda a: regexp_matches(a, '[;|\r\n]'))), false)"""
