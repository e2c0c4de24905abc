"""Running revenue per purchase day from a stream of order items.

Items stream in; orders are a static table (exact copies counted once). Each item takes
the calendar date of its order's valid purchase time (a stream-static inner join, so
items of unknown orders or without a valid time drop out). The purchase time (as the
UTC instant of its zone-less value) is the event time, with a 60-day watermark: exact repeated item rows are dropped while their
state lives, and a row more than 60 days behind the newest purchase time already seen
is dropped as late, so a late repeat still counts once and state stays bounded.

Per micro-batch the full (small: one row per day) result is written as a new version
folder named by the batch id; a replayed batch rewrites the same version, so the
newest version is always the exact running result. Versions written earlier in the
same run are removed once a newer one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.timestamps import parse_time

LATENESS = "60 days 1 second"  # a row as old as the watermark itself is dropped, and 60 days must count


def daily_revenue_stream(items: DataFrame, orders: DataFrame, lateness: str = LATENESS) -> DataFrame:
    times = (orders.select("order_id", parse_time("order_purchase_timestamp").alias("purchased_at"))
             .where(F.col("purchased_at").isNotNull()).distinct())
    item_cols = items.columns
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    event_time = F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, F.col("purchased_at")))
    dated = (items.join(times, "order_id").withColumn("_event", event_time)
             .withWatermark("_event", lateness))
    unique = dated.dropDuplicatesWithinWatermark(item_cols)
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    return (unique.groupBy(F.to_date("purchased_at").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("revenue")))


def run_daily_revenue(spark: SparkSession, landing: str, item_schema: StructType | str,
                      orders: DataFrame, target: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    reader = spark.readStream.schema(item_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    result = daily_revenue_stream(reader.parquet(landing), orders)

    from starforge.session import remove_own_folder

    written: list[str] = []

    def write_version(batch: DataFrame, batch_id: int) -> None:
        path = f"{target}/v={batch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
        # Once the new version is complete, drop the versions this run wrote before it.
        for old in written:
            if old != path:
                remove_own_folder(spark, old)
        written[:] = [path]

    query = (result.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_version).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version written by :func:`run_daily_revenue`."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = sorted(s.getPath().getName() for s in fs.listStatus(path)
                      if s.getPath().getName().startswith("v=")
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not versions:
        raise FileNotFoundError(f"no complete revenue version below {target}")
    return spark.read.parquet(f"{target}/{versions[-1]}")
