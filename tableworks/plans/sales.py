"""Sales warehouse: load product, customer and sale extracts into a star schema and report.

Inputs are the rows of three CSV files, typed by position and carrying their
``line_no`` (file order):

* ``product_csv``  -> ``products_dim``  (first row per product id wins)
* ``customer_csv`` -> ``customers_dim`` (first row per customer id wins)
* ``sale_csv``     -> ``sales_fact`` plus a quarantine of refused rows

and the report is total sales and sale count per product category.

Scale notes. Dimension loads keep the first row per key with a
``row_number() == 1`` filter, which Spark pre-limits on the map side, so a
hot id collapses before the shuffle. Fact de-duplication pre-aggregates the
first line per sale id and joins it back (AQE can split a hot key). The
category report aggregates sales per product *before* joining the product
dimension, so the join sees one row per product instead of one per sale,
and a product holding a large share of sales is combined map-side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.dates import leading_ymd_date
from tableworks.operators.keys import append_new_keys, content_name, first_per_key
from tableworks.session import run_folder
from tableworks.sources.tables import SCHEMAS, read_table

MONEY = "decimal(18,6)"

# ---------------------------------------------------------------------------
# Transformations (DataFrame in, DataFrame out)
# ---------------------------------------------------------------------------


def product_dimension(products: DataFrame) -> DataFrame:
    """Products dimension: the first file row of each product id; price as money."""
    rows = products.select("product_id", "name", "category", F.col("price").cast(MONEY).alias("price"), "line_no")
    return first_per_key(rows, ["product_id"], ["line_no"]).drop("line_no")


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Customers dimension: the first file row of each customer id."""
    rows = customers.select("customer_id", "name", "region", "line_no")
    return first_per_key(rows, ["customer_id"], ["line_no"]).drop("line_no")


def clean_sale_dates(sales: DataFrame) -> DataFrame:
    """Rows whose typed sale date starts with a real ``yyyy-m-d`` date, with that date."""
    return (sales.select("line_no", "sale_date", leading_ymd_date("sale_date").alias("clean_date"))
            .where(F.col("clean_date").isNotNull()))


def label_sales(sales: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Every sale row with ``clean_date`` and ``reject_reason`` (NULL when it loads).

    Reasons, first that applies: ``missing_field`` (product, quantity or amount
    NULL), ``bad_date``, ``duplicate`` (an earlier line with the same sale id
    passed both tests, or the id is already in ``loaded_ids``). The first
    passing line of every repeated sale id is pre-aggregated (combined map-side) and
    joined back, so a hot sale id never sends all its rows to one task unsplit. Only
    repeated ids are held in memory; the sales stream past them unsorted.
    """
    parsed = sales.withColumn("clean_date", leading_ymd_date("sale_date")).withColumn(
        "_tw_reason",
        F.when(F.col("product_id").isNull() | F.col("quantity").isNull() | F.col("amount").isNull(),
               F.lit("missing_field"))
        .when(F.col("clean_date").isNull(), F.lit("bad_date")),
    )
    firsts = (parsed.where(F.col("_tw_reason").isNull() & F.col("sale_id").isNotNull())
              .groupBy("sale_id").agg(F.min("line_no").alias("_tw_first"), F.count(F.lit(1)).alias("_tw_n"))
              .where("_tw_n > 1").drop("_tw_n").hint("shuffle_hash"))
    labeled = parsed.join(firsts, "sale_id", "left")
    dup = F.col("line_no") != F.col("_tw_first")
    if loaded_ids is not None:
        seen = loaded_ids.select(F.col("sale_id").alias("_tw_id")).distinct().withColumn("_tw_seen", F.lit(True))
        labeled = labeled.join(seen, F.col("sale_id").eqNullSafe(F.col("_tw_id")), "left")
        dup = dup | F.col("_tw_seen").isNotNull()
    reason = F.coalesce(F.col("_tw_reason"), F.when(dup, F.lit("duplicate")))
    return labeled.select(*sales.columns, "clean_date", reason.alias("reject_reason"))


def facts_from_labeled(labeled: DataFrame, *more: str) -> DataFrame:
    """Loaded fact rows: date as DATE, amount as money; with further columns of ``labeled`` if named."""
    return labeled.where(F.col("reject_reason").isNull()).select(
        *more,
        "sale_id", F.col("clean_date").alias("sale_date"), "product_id", "customer_id",
        "quantity", F.col("amount").cast(MONEY).alias("amount"))


def rejects_from_labeled(labeled: DataFrame) -> DataFrame:
    return labeled.where(F.col("reject_reason").isNotNull()).select(
        "line_no", "sale_id", "reject_reason")


def sales_facts(sales: DataFrame) -> DataFrame:
    return facts_from_labeled(label_sales(sales))


def category_report(facts: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Total sales and count per product category, highest total first.

    Sales of products missing from the dimension drop out (inner join).
    Sales are summed per product first; money stays exact decimal.
    """
    per_product = facts.groupBy("product_id").agg(
        F.sum("amount").alias("_tw_total"), F.count(F.lit(1)).alias("_tw_cnt"))
    joined = per_product.join(products_dim.select("product_id", "category"), "product_id")
    return (
        joined.groupBy("category").agg(
            F.sum("_tw_total").cast("decimal(28,6)").alias("total_sales"),
            F.sum("_tw_cnt").cast("bigint").alias("cnt"))
        .orderBy(F.desc("total_sales"), F.asc_nulls_first("category"))
    )


def region_category_report(facts: DataFrame, products_dim: DataFrame,
                           customers_dim: DataFrame) -> DataFrame:
    """Total sales and count per customer region and product category.

    Only sales whose product and customer are both in their dimensions count
    (inner joins). Pairs of product and customer hardly repeat, so sales are summed
    after the joins, map-side per region and category; money stays exact decimal.
    """
    joined = (facts.join(products_dim.select("product_id", "category"), "product_id")
              .join(customers_dim.select("customer_id", "region"), "customer_id"))
    return (
        joined.groupBy("region", "category").agg(
            F.sum("amount").cast("decimal(28,6)").alias("total_sales"),
            F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.asc_nulls_first("region"), F.desc("total_sales"), F.asc_nulls_first("category"))
    )


def customer_retention(facts: DataFrame) -> DataFrame:
    """Per month of customers' first purchase and month of sale: how many of them bought, and for how much.

    Sales are summed per customer and month first, so a busy customer has one row for each month afterwards.
    """
    monthly = facts.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum("amount").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return monthly.withColumn("first_month", first).groupBy("first_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spent").cast("decimal(28,6)").alias("total_sales"))


def sale_orphans(facts: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Loaded sales whose product or customer id is missing from its dimension.

    Sales are read once for both ids and stream past the dimensions' keys, which alone are held in memory.
    """
    def known(dim: DataFrame, key: str) -> DataFrame:
        return dim.select(key).distinct().withColumn(f"_tw_known_{key}", F.lit(True)).hint("shuffle_hash")

    def missing(key: str) -> Column:
        return F.when(F.col(key).isNotNull() & F.col(f"_tw_known_{key}").isNull(),
                      F.struct(F.lit(key).alias("column_name"), F.col(key).alias("missing_key")))

    return (facts.select("sale_id", "product_id", "customer_id")
            .join(known(products_dim, "product_id"), "product_id", "left")
            .join(known(customers_dim, "customer_id"), "customer_id", "left")
            .select("sale_id", F.inline(F.array_compact(F.array(missing("product_id"), missing("customer_id"))))))


def extract_counts(products: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Rows read per input file, before any de-duplication or filtering."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("file"), "rows")
    return count(products, "products").unionByName(count(customers, "customers")).unionByName(
        count(sales, "sales"))


# ---------------------------------------------------------------------------
# Warehouse load: writes tables, returns them
# ---------------------------------------------------------------------------


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_LOADS = "load STRING, attempt STRING, delivery INT"
_STORED = f"{SCHEMAS['sale_csv']}, clean_date DATE, reject_reason STRING, attempt STRING, outcome STRING"


def append_sales(sales: DataFrame, warehouse: str, load: str) -> None:
    """Judge sale rows against what the warehouse holds, and store each once, by outcome.

    ``load`` names this portion. A portion that is stored already is left alone, and one
    that broke off doesn't count: rows count only once their attempt is listed in ``loads``.
    So a job can be stopped at any point and repeated. One load runs at a time. Finished
    loads are numbered from 1, as the sales' ``delivery``.
    """
    spark = sales.sparkSession
    spark.createDataFrame([], _STORED).write.mode("ignore").partitionBy("attempt", "outcome").parquet(
        f"{warehouse}/sales")
    if is_loaded(spark, warehouse, load):
        return
    attempt, before = uuid.uuid4().hex, _finished(spark, warehouse).count()
    labeled = label_sales(sales, stored_facts(spark, warehouse) if before else None).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), "fact").otherwise("reject"))
    labeled.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt", "outcome").parquet(
        f"{warehouse}/sales")
    spark.range(1).select(F.lit(load).alias("load"), F.lit(attempt).alias("attempt"), F.lit(before + 1).alias("delivery")
                          ).write.mode("append").parquet(f"{warehouse}/loads")


def _finished(spark: SparkSession, warehouse: str, load: str | None = None) -> DataFrame:
    loads = spark.read.schema(_LOADS).parquet(f"{warehouse}/loads")
    return loads if load is None else loads.where(F.col("load") == load)


def is_loaded(spark: SparkSession, warehouse: str, load: str) -> bool:
    """Whether the portion of that name is stored whole."""
    spark.createDataFrame([], _LOADS).write.mode("ignore").parquet(f"{warehouse}/loads")
    return not _finished(spark, warehouse, load).isEmpty()


def _stored_sales(spark: SparkSession, warehouse: str, outcome: str, load: str | None) -> DataFrame:
    rows = spark.read.schema(_STORED).parquet(f"{warehouse}/sales").where(F.col("outcome") == outcome)
    return rows.join(_finished(spark, warehouse, load).select("attempt", "delivery"), "attempt")


def stored_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The warehouse's fact table."""
    return facts_from_labeled(_stored_sales(spark, warehouse, "fact", None))


def delivered_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every stored sale with the delivery that brought it, and its product's category and customer's region."""
    facts = facts_from_labeled(_stored_sales(spark, warehouse, "fact", None), "delivery")
    products = spark.read.parquet(f"{warehouse}/products_dim").select("product_id", "category")
    customers = spark.read.parquet(f"{warehouse}/customers_dim").select("customer_id", "region")
    return facts.join(products, "product_id", "left").join(customers, "customer_id", "left").select(
        "sale_id", "delivery", "sale_date", "product_id", "customer_id", "quantity", "amount", "category", "region")


def stored_rejects(spark: SparkSession, warehouse: str, load: str | None = None) -> DataFrame:
    """Quarantined sale rows with their reasons, of all loads or of one."""
    return rejects_from_labeled(_stored_sales(spark, warehouse, "reject", load))


def load_warehouse(products: DataFrame, customers: DataFrame, sales: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Load the three extracts into the warehouse at ``warehouse``, a new or an existing one.

    Keys that it holds win, and only new rows are written. A delivery is known by its content:
    loading the same rows again, in whatever files, writes nothing at all. Returns ``products_dim``,
    ``customers_dim`` and ``sales_fact`` as they are now, with this delivery's ``sale_rejects`` and ``extract_counts``.
    """
    spark, load = sales.sparkSession, content_name(products, customers, sales)
    counts = f"{warehouse}/extract_counts"
    if not is_loaded(spark, warehouse, load):
        append_new_keys(product_dimension(products), "product_id", f"{warehouse}/products_dim")
        append_new_keys(customer_dimension(customers), "customer_id", f"{warehouse}/customers_dim")
        extract_counts(products, customers, sales).withColumn("load", F.lit(load)).write.mode("append").parquet(counts)
        append_sales(sales, warehouse, load)
    return {"products_dim": spark.read.parquet(f"{warehouse}/products_dim"),
            "customers_dim": spark.read.parquet(f"{warehouse}/customers_dim"),
            "sales_fact": stored_facts(spark, warehouse), "sale_rejects": stored_rejects(spark, warehouse, load),
            # A load that broke off and was repeated has counted its rows twice.
            "extract_counts": spark.read.parquet(counts).where(F.col("load") == load).select("file", "rows").distinct()}


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables: (spark, folder) -> DataFrame
# ---------------------------------------------------------------------------


def sales_etl_run(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Full ETL: load into ``warehouse`` (default: a new one), then report sales per product category."""
    p, c, s = (read_table(spark, folder, n) for n in ("product_csv", "customer_csv", "sale_csv"))
    wh = load_warehouse(p, c, s, warehouse or run_folder(spark, "sales_etl"))
    return category_report(wh["sales_fact"], wh["products_dim"])


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The category report as one lazy plan, without writing the warehouse."""
    p, s = (read_table(spark, folder, n) for n in ("product_csv", "sale_csv"))
    return category_report(sales_facts(s), product_dimension(p))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per customer region and product category over the loaded warehouse."""
    p, c, s = (read_table(spark, folder, n) for n in ("product_csv", "customer_csv", "sale_csv"))
    return region_category_report(sales_facts(s), product_dimension(p), customer_dimension(c))


def customer_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_retention(sales_facts(read_table(spark, folder, "sale_csv")))


def product_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    dim = product_dimension(read_table(spark, folder, "product_csv"))
    return write_table(dim, f"{run_folder(spark, 'products_dim')}/products_dim")


def customer_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    dim = customer_dimension(read_table(spark, folder, "customer_csv"))
    return write_table(dim, f"{run_folder(spark, 'customers_dim')}/customers_dim")


def sales_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "sales_fact")
    append_sales(read_table(spark, folder, "sale_csv"), out, "sale_csv")
    return stored_facts(spark, out)


def sale_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rejects_from_labeled(label_sales(read_table(spark, folder, "sale_csv")))


def clean_sale_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sale_dates(read_table(spark, folder, "sale_csv"))


def extract_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_counts(*(read_table(spark, folder, n)
                            for n in ("product_csv", "customer_csv", "sale_csv")))


def sale_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    p, c, s = (read_table(spark, folder, n) for n in ("product_csv", "customer_csv", "sale_csv"))
    return sale_orphans(sales_facts(s), product_dimension(p), customer_dimension(c))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, for tests
# ---------------------------------------------------------------------------

_SQL_PARSED_SALES = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
      try_cast(regexp_extract(sale_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
               lpad(regexp_extract(sale_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
               lpad(regexp_extract(sale_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0')
               AS DATE)
    END AS clean_date
  FROM sale_csv
),
reasoned AS (
  SELECT *, CASE WHEN product_id IS NULL OR quantity IS NULL OR amount IS NULL THEN 'missing_field'
                 WHEN clean_date IS NULL THEN 'bad_date' END AS r0
  FROM parsed
),
labeled AS (
  SELECT *, coalesce(r0, CASE WHEN line_no <> min(line_no) FILTER (WHERE r0 IS NULL)
                                   OVER (PARTITION BY sale_id) THEN 'duplicate' END) AS reject_reason
  FROM reasoned
),
facts AS (
  SELECT sale_id, clean_date AS sale_date, product_id, customer_id, quantity,
         CAST(amount AS DECIMAL(18,6)) AS amount
  FROM labeled WHERE reject_reason IS NULL
)"""

_SQL_DIMS = r"""
products_dim AS (
  SELECT product_id, name, category, CAST(price AS DECIMAL(18,6)) AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS rn FROM product_csv)
  WHERE rn = 1
),
customers_dim AS (
  SELECT customer_id, name, region
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn FROM customer_csv)
  WHERE rn = 1
)"""

PRODUCT_DIMENSION_SQL = f"WITH {_SQL_DIMS} SELECT * FROM products_dim"
CUSTOMER_DIMENSION_SQL = f"WITH {_SQL_DIMS} SELECT * FROM customers_dim"
SALES_FACTS_SQL = f"WITH {_SQL_PARSED_SALES} SELECT * FROM facts"
SALE_REJECTS_SQL = (f"WITH {_SQL_PARSED_SALES} SELECT line_no, sale_id, reject_reason "
                    f"FROM labeled WHERE reject_reason IS NOT NULL")
CLEAN_SALE_DATES_SQL = (f"WITH {_SQL_PARSED_SALES} SELECT line_no, sale_date, clean_date "
                        f"FROM parsed WHERE clean_date IS NOT NULL")
CATEGORY_REPORT_SQL = f"""WITH {_SQL_PARSED_SALES}, {_SQL_DIMS}
SELECT d.category, CAST(sum(f.amount) AS DECIMAL(28,6)) AS total_sales, count(*) AS cnt
FROM facts f JOIN products_dim d ON f.product_id = d.product_id
GROUP BY d.category
ORDER BY total_sales DESC, category ASC NULLS FIRST"""
SALE_ORPHANS_SQL = f"""WITH {_SQL_PARSED_SALES}, {_SQL_DIMS}
SELECT sale_id, 'product_id' AS column_name, product_id AS missing_key FROM facts f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_dim d WHERE d.product_id = f.product_id)
UNION ALL
SELECT sale_id, 'customer_id', customer_id FROM facts f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_dim d WHERE d.customer_id = f.customer_id)"""
EXTRACT_COUNTS_SQL = """
SELECT 'products' AS file, count(*) AS rows FROM product_csv
UNION ALL SELECT 'customers', count(*) FROM customer_csv
UNION ALL SELECT 'sales', count(*) FROM sale_csv"""
REGION_CATEGORY_REPORT_SQL = f"""WITH {_SQL_PARSED_SALES}, {_SQL_DIMS}
SELECT c.region, p.category, CAST(sum(f.amount) AS DECIMAL(28,6)) AS total_sales, count(*) AS cnt
FROM facts f JOIN products_dim p ON f.product_id = p.product_id
JOIN customers_dim c ON f.customer_id = c.customer_id
GROUP BY c.region, p.category
ORDER BY c.region ASC NULLS FIRST, total_sales DESC, p.category ASC NULLS FIRST"""
CUSTOMER_RETENTION_SQL = f"""WITH {_SQL_PARSED_SALES},
months AS (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, amount,
         CAST(date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id)) AS DATE) AS first_month
  FROM facts
)
SELECT first_month, month, count(DISTINCT customer_id) AS customers, CAST(sum(amount) AS DECIMAL(28,6)) AS total_sales
FROM months GROUP BY first_month, month"""
