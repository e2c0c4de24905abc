"""Incremental maintenance of the star: customer upserts and fact appends.

Both keep existing surrogate ids stable and give new rows ids that continue after the
largest id in use, numbered in source order, so a rerun with the same input produces
exactly the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import clean_city, clean_state
from starforge.operators.ids import number_rows
from starforge.plans.star import FACT_ORDER, sales_lines
from starforge.session import fresh_subfolder
from starforge.sources.raw import POSITION

CUSTOMER_DIM_SCHEMA = "id_cliente bigint, customer_id string, nombre string, ciudad string, estado string"


def latest_customer_values(batch: DataFrame) -> DataFrame:
    """Per customer_id of a batch: cleaned values of its last row and its first position.

    ``max_by`` / ``min`` are partial aggregates, so an id repeated on many rows is
    combined map-side.
    """
    values = F.struct(
        F.col("customer_unique_id").alias("nombre"),
        clean_city("customer_city").alias("ciudad"),
        clean_state("customer_state").alias("estado"))
    return (batch.groupBy("customer_id")
            .agg(F.max_by(values, F.col(POSITION)).alias("_v"), F.min(POSITION).alias("_first"))
            .select("customer_id", "_first", "_v.nombre", "_v.ciudad", "_v.estado"))


def merge_customer_dimension(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw customers rows (with ``_pos``) into a customer dimension.

    Existing customer_ids keep their id and take the values of their last batch row;
    new customer_ids get ids after the largest existing id, in order of first
    appearance in the batch. Merging the same batch twice changes nothing.
    """
    latest = latest_customer_values(batch)
    updated = (existing.alias("e").join(latest.alias("b"), "customer_id", "left")
               .select(F.col("e.id_cliente"), "customer_id",
                       *[F.when(F.col("b._first").isNotNull(), F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")).alias(c)
                         for c in ("nombre", "ciudad", "estado")]))
    start = existing.select(F.coalesce(F.max("id_cliente"), F.lit(0))).scalar()
    new = latest.join(existing.select("customer_id"), "customer_id", "left_anti")
    numbered = number_rows(new, ["_first"], "_n")
    added = numbered.select((F.col("_n") + start).alias("id_cliente"), "customer_id", "nombre", "ciudad", "estado")
    return updated.unionByName(added)


def empty_customer_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CUSTOMER_DIM_SCHEMA)


class CustomerDimensionTable:
    """A customer dimension stored as numbered Parquet versions under one folder.

    Each upsert writes a new version and never rewrites the one it reads, so a job
    that stops half-way leaves the previous version intact and can simply be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def current(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return empty_customer_dimension(self.spark)
        return self.spark.read.parquet(f"{self.folder}/v={versions[-1]}")

    def upsert(self, batch: DataFrame) -> DataFrame:
        versions = self._versions()
        merged = merge_customer_dimension(self.current(), batch)
        target = f"{self.folder}/v={(versions[-1] + 1) if versions else 1}"
        merged.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)


def append_fact(existing_fact: DataFrame, raw: dict[str, DataFrame], dims: dict[str, DataFrame],
                new_orders: DataFrame, new_items: DataFrame) -> DataFrame:
    """Fact rows for newly arrived orders and items, numbered after the existing fact.

    ``raw['shop_orders']`` and ``raw['order_items']`` hold all rows seen so far (with
    ``_pos``); ``new_orders`` / ``new_items`` hold the ``_pos`` values that arrived in
    this increment. New rows are the order-item pairs with at least one new side, with
    the same lookups as the full build against the given dimensions, and ids that
    continue after the largest existing ``id_venta`` in the full build's row order.
    The new rows are kept below the shared folder, since the result reads them.
    """
    fresh_o = new_orders.select(POSITION)
    fresh_i = new_items.select(POSITION)
    orders, items = raw["shop_orders"], raw["order_items"]
    # Only pairs with a new side are joined: new orders with every item, and earlier
    # orders with new items. The two sets are disjoint, and the work grows with the
    # increment, not with the whole history.
    with_new_orders = sales_lines(dict(raw, shop_orders=orders.join(fresh_o, POSITION, "left_semi")), dims)
    with_new_items = sales_lines(dict(raw, shop_orders=orders.join(fresh_o, POSITION, "left_anti"),
                                      order_items=items.join(fresh_i, POSITION, "left_semi")), dims)
    # Numbering reads its input several times; from a file that doesn't repeat the joins.
    spark = existing_fact.sparkSession
    written = fresh_subfolder(spark, "new-fact-lines")
    with_new_orders.unionByName(with_new_items).write.parquet(written)
    new_lines = spark.read.parquet(written)
    start = existing_fact.select(F.coalesce(F.max("id_venta"), F.lit(0))).scalar()
    numbered = number_rows(new_lines, list(FACT_ORDER), "_n")
    return numbered.withColumn("id_venta", F.col("_n") + start).drop("_n", "_o", "_i", "_cz")
