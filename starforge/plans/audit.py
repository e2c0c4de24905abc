"""Checks and profiles of a sales warehouse as it is stored, whoever loaded it.

They take the stored tables by name: ``VersionedTables.open(STAR_TABLES)`` for a folder of Parquet
tables, :func:`database_tables` for a database. Nothing is rebuilt or changed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.concurrency import run_concurrently
from starforge.plans.checks import foreign_key_check, primary_key_check
from starforge.plans.star import FOREIGN_KEYS, PRIMARY_KEYS, STAR_TABLES
from starforge.plans.warehouse import verify_counts
from starforge.sources.jdbc import JdbcWarehouse


def database_tables(warehouse: JdbcWarehouse) -> dict[str, DataFrame]:
    return {name: warehouse.read_by_id(name, PRIMARY_KEYS[name]) for name in STAR_TABLES}


def warehouse_audit(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per key column of the stored star: its table's rows, and how many of them break the key.

    A primary key is broken on rows where it is null or also on another row, a foreign key of
    the fact where it is not null and missing from its dimension. The first empty table fails the audit by name.
    """
    def broken(found: DataFrame, name: str) -> dict[str, int]:
        return {r[name]: r["n"] for r in found.groupBy(name).agg(F.sum("occurrences").alias("n")).collect()}

    counts = {r["table_name"]: r["row_count"] for r in verify_counts(spark, tables).collect()}
    primary, foreign = run_concurrently([lambda: broken(primary_key_check(tables), "table_name"),
                                         lambda: broken(foreign_key_check(tables), "fk_column")])
    rows = [(name, PRIMARY_KEYS[name], counts[name], primary.get(name, 0)) for name in STAR_TABLES]
    rows += [("fact_sales", key, counts["fact_sales"], foreign.get(key, 0)) for key in FOREIGN_KEYS]
    return spark.createDataFrame(rows, "table_name string, column_name string, row_count bigint, violations bigint")


def column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: the table's rows, the column's nulls, and its different values.

    Values are counted per column first, so only one row per different value and task is shuffled.
    """
    frames = []
    for name, table in tables.items():
        cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in table.columns)))
        values = table.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
        frames.append(values.groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, frames)
