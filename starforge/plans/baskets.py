"""Products that are bought together.

The pairs of an order grow with the square of its products, so an order with very many products is cut
into blocks of products: every pair of blocks is joined on its own and lands in its own task.
An ordinary order is one block, and its products are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.raw import read_table

BLOCK_PRODUCTS = 256


def product_pairs(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """(order_id, product_a, product_b) for each pair in ``baskets`` (distinct order_id, product_id)."""
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    blocks = F.ceil(F.col("products") / block_products).cast("int")
    placed = (baskets.join(sizes, "order_id")
              .select("order_id", "product_id", blocks.alias("blocks"), F.pmod(F.xxhash64("product_id"), blocks).cast("int").alias("block")))
    # The pair of blocks (low, high) is met by both blocks' products, from two sides.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sides = placed.select("order_id", "product_id", "block", other.alias("other")).select(
        "order_id", "product_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    left = sides.where("block = low").select("order_id", "low", "high", F.col("product_id").alias("left"))
    right = sides.where("block = high").select("order_id", "low", "high", F.col("product_id").alias("right"))
    # Within one block each pair is met twice, across two blocks once.
    return (left.join(right, ["order_id", "low", "high"]).where("left < right or (low < high and left > right)")
            .select("order_id", F.least("left", "right").alias("product_a"), F.greatest("left", "right").alias("product_b")))


def bought_together(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Per pair of products that share an order: how many orders hold both, and how far that is from chance.

    A product counts once per order. ``lift`` is 1 if the two products meet as often as they would
    by chance. Rows without an order or a product are left out.
    """
    baskets = items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    together = product_pairs(baskets, block_products).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("bought"))
    in_orders = lambda side: bought.select(F.col("product_id").alias(f"product_{side}"), F.col("bought").alias(f"orders_{side}"))
    all_orders = items.select(F.count_distinct("order_id")).scalar()
    return (together.join(in_orders("a"), "product_a").join(in_orders("b"), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return bought_together(read_table(spark, folder, "order_items"))


BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
bought AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, pairs.n AS orders, x.n AS orders_a, y.n AS orders_b,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_items) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN bought x ON x.product_id = a JOIN bought y ON y.product_id = b"""
