"""Products that the same customers buy."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.plans import sales
from tableworks.session import run_folder
from tableworks.sources.tables import read_table


#: Pairs that are counted in one task, and products of one customer that one task pairs with the others.
_PAIRS, _PRODUCTS = 1_000_000, 1_000


def product_pairs(bought: DataFrame) -> DataFrame:
    """Each pair of different products once for every customer who bought both, the smaller id first.

    ``bought`` has each customer's products once. A customer with very many is split over several tasks.
    """
    shares = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / _PRODUCTS).cast("int").alias("shares"))
    dealt = bought.join(shares.hint("shuffle_hash"), "customer_id")
    one = dealt.select("customer_id", F.pmod(F.hash("product_id"), "shares").alias("share"), "product_id")
    other = dealt.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
                         F.col("product_id").alias("other_product_id"))
    return one.join(other, ["customer_id", "share"]).where("product_id < other_product_id").select("product_id", "other_product_id")


def bought_together(facts: DataFrame, most: int = 5) -> DataFrame:
    """For each product, the ``most`` other products that most of its customers bought too, best first.

    Purchases are made distinct and stored before they are paired, and each pair of a customer's products is made once.
    Few pairs repeat within a task, so they are dealt out uncounted, to as many tasks as keep each one's counts small.
    Products are in groups and a task counts the pairs of two groups, so that few tasks find candidates for one product.
    The work grows with the squares of how many different products customers buy.
    """
    spark = facts.sparkSession
    bought = sales.write_table(
        facts.where("product_id IS NOT NULL AND customer_id IS NOT NULL").select("customer_id", "product_id").distinct(),
        f"{run_folder(spark, 'bought_together')}/bought")
    products = F.col("count").cast("double")
    made = bought.groupBy("customer_id").count().agg(F.sum(products * (products - 1) / 2)).first()[0] or 0
    groups = math.ceil(math.sqrt(2 * made / _PAIRS)) or 1
    one, other = (F.pmod(F.xxhash64(name), F.lit(groups)).cast("int") for name in ("product_id", "other_product_id"))
    larger = F.greatest(one, other)
    task = (F.floor(larger * (larger + 1) / 2) + F.least(one, other)).cast("int")  # numbers the pairs of groups without gaps
    pairs = (product_pairs(bought).withColumn("task", task).repartitionById(groups * (groups + 1) // 2, F.col("task"))
             .groupBy("task", "product_id", "other_product_id").agg(F.count(F.lit(1)).alias("common_customers")))
    both_ways = F.inline(F.array(F.struct("product_id", "other_product_id"),
                                 F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"))))
    order = Window.partitionBy("product_id").orderBy(F.desc("common_customers"), "other_product_id")
    best = pairs.select("common_customers", both_ways).withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    customers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    return best.join(customers, "product_id").select(
        "product_id", "position", "other_product_id", "common_customers", "customers")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return bought_together(sales.sales_facts(read_table(spark, folder, "sale_csv")))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM ({sales.SALES_FACTS_SQL})),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY common_customers DESC, other_product_id) AS position,
       other_product_id, common_customers, (SELECT count(*) FROM bought c WHERE c.product_id = pairs.product_id) AS customers
FROM pairs QUALIFY position <= 5"""
