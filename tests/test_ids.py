"""Gap-free ids do not depend on partitioning, block size or reruns."""

import random

from pyspark.sql import functions as F

from starforge.operators.ids import number_rows
from starforge.sources.raw import read_table


def _ids(df):
    return sorted((r["p"], r["k"], r["rid"]) for r in df.collect())


def test_ids_follow_order_whatever_the_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(1, 10_000), rng.randrange(3)) for _ in range(3000)]
    base = spark.createDataFrame(rows, "p long, k int").dropDuplicates(["p", "k"])
    expected = sorted(((p, k) for p, k in {(r[0], r[1]) for r in rows}))
    want = sorted((p, k, i + 1) for i, (p, k) in enumerate(expected))
    for parts in (1, 7, 31):
        for block in (5, 64, 1 << 16):
            df = number_rows(base.repartition(parts), ["p", "k"], "rid", block_size=block)
            assert _ids(df) == want


def test_one_position_with_most_rows_is_spread(spark):
    """One of 300 positions holds 6,000 of 7,200 rows; its ids are unchanged, and no task ranks more than a few."""
    rows = spark.range(7200).selectExpr("if(id < 6000, 77, id % 300) AS p", "id AS k").repartition(5)
    want = sorted((r.p, r.k) for r in rows.collect())
    numbered = number_rows(rows, ["p", "k"], "rid", block_size=64)
    assert _ids(numbered) == [(p, k, i + 1) for i, (p, k) in enumerate(want)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_rows(rows, ["p", "k"], "rid", block_size=64)
        tasks = [r.n for r in numbered.groupBy(F.spark_partition_id()).agg(F.count("rid").alias("n"), F.max("rid")).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(tasks) == 8 and max(tasks) < 7200 / 4


def test_file_positions_are_exact_and_stable(spark, data_root):
    orders = read_table(spark, f"{data_root}/odd", "shop_orders", position=True)
    first = [r["order_id"] for r in orders.orderBy("_pos").collect()]
    import pandas as pd

    assert first == list(pd.read_parquet(f"{data_root}/odd/shop_orders.parquet").order_id)
    again = orders.repartition(5).select("_pos", "order_id").orderBy("_pos").collect()
    assert [r["order_id"] for r in again] == first
    assert [r["_pos"] for r in again] == list(range(1, len(first) + 1))


def test_positions_span_several_files(spark, tmp_path):
    folder = str(tmp_path / "multi.parquet")
    spark.range(0, 1000).withColumn("v", F.col("id") * 2).repartition(4, "id").write.parquet(folder)
    df = spark.read.parquet(folder)
    from starforge.sources.raw import with_position

    pos = with_position(df).collect()
    assert sorted(r["_pos"] for r in pos) == list(range(1, 1001))
    files = sorted(df.inputFiles())
    import pyarrow.parquet as pq

    expected = []
    for f in files:
        expected += pq.read_table(f.replace("file:", "")).column("id").to_pylist()
    got = [r["id"] for r in sorted(pos, key=lambda r: r["_pos"])]
    assert got == expected
