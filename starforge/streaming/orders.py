"""Streaming order ingestion with dedup by order id and a quarantine sink.

Order rows arrive as Parquet files in a landing folder. Two streaming queries read
the same source with their own checkpoints:

* valid rows (a valid ``yyyy-MM-dd HH:mm:ss`` purchase time) are deduplicated by
  order_id in the state store - a repeat is dropped however late it arrives - and
  appended to the orders table;
* rows with a null or invalid purchase time are appended to the quarantine table.

Both sinks are Parquet file sinks, which commit each micro-batch through their own
metadata log, so a query stopped at any point and restarted from its checkpoint
neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.timestamps import parse_time

ORDERS_OUTPUT = ("order_id", "customer_id", "order_status", "purchased_at")


def order_stream(spark: SparkSession, landing: str, schema: StructType | str,
                 files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def valid_orders(stream: DataFrame) -> DataFrame:
    parsed = stream.withColumn("purchased_at", parse_time("order_purchase_timestamp"))
    return (parsed.where(F.col("purchased_at").isNotNull())
            .dropDuplicates(["order_id"])
            .select(*ORDERS_OUTPUT))


def invalid_orders(stream: DataFrame) -> DataFrame:
    return stream.where(parse_time("order_purchase_timestamp").isNull())


def ingest_orders(spark: SparkSession, landing: str, schema: StructType | str, target: str,
                  checkpoints: str, files_per_batch: int | None = None,
                  available_now: bool = True) -> tuple:
    """Start (or resume) both queries; with ``available_now`` run them to the end."""
    stream = order_stream(spark, landing, schema, files_per_batch)
    queries = []
    for name, df in (("orders", valid_orders(stream)), ("quarantine", invalid_orders(stream))):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoints}/{name}")
                  .option("path", f"{target}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return tuple(queries)
