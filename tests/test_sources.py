"""Loading raw tables: missing tables, name binding, and the command line."""

import shutil

import pytest

from starforge.plans import profiling
from starforge.sources.csv import read_raw_csv_table
from starforge.sources.raw import RAW_TABLES, MissingTableError, read_table


def test_missing_table_fails_naming_it(spark, data_root, tmp_path):
    for name in RAW_TABLES:
        if name != "sellers":
            shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    with pytest.raises(MissingTableError, match="'sellers'"):
        profiling.raw_extract_job(spark, str(tmp_path))


def test_extra_and_reordered_columns_are_bound_by_name(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from starforge.plans.star import dim_customer_job

    src = spark.read.parquet(f"{data_root}/sf0.001/customers.parquet")
    shuffled = src.select("customer_state", F.lit("x").alias("extra"), *reversed(src.columns[:-1]))
    shuffled.coalesce(1).write.parquet(str(tmp_path / "customers.parquet"))
    got = [tuple(r) for r in dim_customer_job(spark, str(tmp_path)).orderBy("id_cliente").collect()]
    want = [tuple(r) for r in dim_customer_job(spark, f"{data_root}/sf0.001").orderBy("id_cliente").collect()]
    assert got == want


def test_command_line_writes_every_violation(spark, data_root, tmp_path):
    from starforge.__main__ import main

    for name in RAW_TABLES:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    translation = spark.read.parquet(str(tmp_path / "product_category_name_translation.parquet"))
    translation.union(translation).write.parquet(str(tmp_path / "twice.parquet"))
    assert main(["check", "--raw", str(tmp_path), "--output", str(tmp_path / "out"),
                 "--table-file", "product_category_name_translation=twice.parquet"]) == 0
    found = spark.read.parquet(str(tmp_path / "out" / "lookup_keys"))
    assert found.count() >= translation.count() > 20


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_positions_follow_the_files_without_moving_rows(spark, tmp_path, kind):
    folder = str(tmp_path / f"sellers.{kind}")
    for part in range(3):
        rows = spark.range(part * 10, part * 10 + 10, 1, 1).selectExpr("cast(id as string) seller_id", "1 seller_zip_code_prefix", "'a' seller_city", "'b' seller_state")
        getattr(rows.write.mode("append").option("header", "true"), kind)(f"{folder}/part={part}")
    read = read_table if kind == "parquet" else read_raw_csv_table
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of unknown size
    try:
        table = read(spark, str(tmp_path), "sellers", position=True)
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r.seller_id: r._pos for r in table.collect()} == {str(i): i + 1 for i in range(30)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
