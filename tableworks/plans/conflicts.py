"""Rows of the sales files that contradict the loaded row with the same id.

A load keeps one row per id and passes over the others. Most of those merely repeat the loaded row; the
rest disagree with it, and somebody has to decide which is right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.keys import first_per_key
from tableworks.plans import sales
from tableworks.sources.tables import read_table


def contradictions(passed: DataFrame, loaded: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows of ``passed`` that differ from the row of ``loaded`` with the same key, and in which columns.

    Both have a ``line_no``. NULL equals only NULL. ``loaded`` has one row per key, so a key that holds many
    rows of ``passed`` can be split between tasks.
    """
    kept = loaded.select(key, F.col("line_no").alias("loaded_line_no"), F.struct(*columns).alias("_tw_loaded"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col("_tw_loaded")[name]), F.lit(name)) for name in columns]))
    return passed.join(kept, key).withColumn("changed_columns", changed).where(F.size("changed_columns") > 0).select(
        "line_no", F.col(key).alias("id"), "loaded_line_no", "changed_columns")


def delivery_conflicts(products: DataFrame, customers: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """The contradicting rows of all three files, compared as the load would store them.

    Sales that the load refuses for another reason than their repeated id are left out.
    """
    products = products.withColumn("price", F.col("price").cast(sales.MONEY))
    labeled = sales.label_sales(sale_rows)
    repeated = labeled.where("reject_reason = 'duplicate'").withColumn("reject_reason", F.lit(None).cast("string"))
    found = {
        "products": contradictions(products, first_per_key(products, ["product_id"], ["line_no"]),
                                   "product_id", ["name", "category", "price"]),
        "customers": contradictions(customers, first_per_key(customers, ["customer_id"], ["line_no"]),
                                    "customer_id", ["name", "region"]),
        "sales": contradictions(sales.facts_from_labeled(repeated, "line_no"), sales.facts_from_labeled(labeled, "line_no"),
                                "sale_id", ["sale_date", "product_id", "customer_id", "quantity", "amount"]),
    }
    products_found, customers_found, sales_found = (rows.select(F.lit(name).alias("file"), "*") for name, rows in found.items())
    return products_found.unionByName(customers_found).unionByName(sales_found)


def delivery_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_conflicts(*(read_table(spark, folder, name) for name in ("product_csv", "customer_csv", "sale_csv")))


def _changed(*pairs: tuple[str, str, str]) -> str:
    cases = ", ".join(f"CASE WHEN {new} IS DISTINCT FROM {old} THEN '{name}' END" for name, new, old in pairs)
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


DELIVERY_CONFLICTS_SQL = f"""
WITH days AS (
  SELECT *, regexp_extract(sale_date, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})', ['y', 'm', 'd']) AS part FROM sale_csv
),
good AS (
  SELECT *, try_cast(part.y || '-' || lpad(part.m, 2, '0') || '-' || lpad(part.d, 2, '0') AS DATE) AS day
  FROM days WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND amount IS NOT NULL
),
found AS (
  SELECT 'products' AS file, p.line_no, p.product_id AS id, l.line_no AS loaded_line_no,
         {_changed(("name", "p.name", "l.name"), ("category", "p.category", "l.category"),
                   ("price", "p.price::DECIMAL(18,6)", "l.price::DECIMAL(18,6)"))} AS changed_columns
  FROM product_csv p JOIN product_csv l ON p.product_id = l.product_id
  WHERE l.line_no = (SELECT min(line_no) FROM product_csv m WHERE m.product_id = p.product_id)
  UNION ALL
  SELECT 'customers', c.line_no, c.customer_id, l.line_no,
         {_changed(("name", "c.name", "l.name"), ("region", "c.region", "l.region"))}
  FROM customer_csv c JOIN customer_csv l ON c.customer_id = l.customer_id
  WHERE l.line_no = (SELECT min(line_no) FROM customer_csv m WHERE m.customer_id = c.customer_id)
  UNION ALL
  SELECT 'sales', s.line_no, s.sale_id, l.line_no,
         {_changed(("sale_date", "s.day", "l.day"), ("product_id", "s.product_id", "l.product_id"),
                   ("customer_id", "s.customer_id", "l.customer_id"), ("quantity", "s.quantity", "l.quantity"),
                   ("amount", "s.amount::DECIMAL(18,6)", "l.amount::DECIMAL(18,6)"))}
  FROM good s JOIN good l ON s.sale_id = l.sale_id
  WHERE s.day IS NOT NULL AND l.line_no = (SELECT min(line_no) FROM good m WHERE m.sale_id = s.sale_id AND m.day IS NOT NULL)
)
SELECT * FROM found WHERE len(changed_columns) > 0"""
