"""Product pairs against counting them in plain Python."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starforge.plans.baskets import bought_together, product_pairs


@pytest.mark.parametrize("block_products", [1, 3, 256])
def test_pairs_and_lifts(spark, block_products):
    pick = random.Random(2)
    orders = {f"o{i}": {f"p{pick.randint(0, 12)}" for _ in range(pick.choice([1, 2, 4]))} for i in range(60)}
    orders["large"] = {f"p{i}" for i in range(40)}
    rows = [(order, product, "x") for order, products in orders.items() for product in products for _ in range(pick.choice([1, 1, 3]))]
    rows += [(None, "p1", "x"), (None, "p2", "x"), ("o1", None, "x")]
    together = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    holding = Counter(product for products in orders.values() for product in products)
    got = bought_together(spark.createDataFrame(rows, "order_id string, product_id string, orders string"), block_products).collect()
    assert {(r.product_a, r.product_b): (r.orders, r.orders_a, r.orders_b, round(r.lift, 9)) for r in got} == {
        (a, b): (n, holding[a], holding[b], round(n * len(orders) / (holding[a] * holding[b]), 9)) for (a, b), n in together.items()}
    assert len(got) == len(together)


def test_a_large_order_is_spread_over_many_tasks(spark):
    baskets = spark.range(2000).selectExpr("'one' AS order_id", "cast(id AS string) AS product_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r["count"] for r in product_pairs(baskets, 100).groupBy(spark_partition()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 2000 * 1999 // 2
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 4


def spark_partition():
    from pyspark.sql import functions as F

    return F.spark_partition_id()
