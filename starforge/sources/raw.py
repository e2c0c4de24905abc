"""Reading the raw marketplace extracts.

Each raw table is one Parquet file or folder named ``<table>.parquet`` under a common
folder. Columns are bound by name, never by position, so extra or reordered columns do
not matter. Row order is part of the data: surrogate ids and "first seen" rules follow
the export order, so every table can be read with an explicit 1-based ``_pos`` column
holding the row's position across the whole table (file by file, in path order).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The nine raw tables of one nightly extract, in the order they are loaded and reported.
RAW_TABLES = (
    "customers",
    "geolocation",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "product_category_name_translation",
)

# The seven raw tables the sales star is built from.
# Columns of each raw table as exported, with their types. Times are kept as text.
RAW_SCHEMAS = {
    "customers": {"customer_id": "string", "customer_unique_id": "string",
                  "customer_zip_code_prefix": "int", "customer_city": "string",
                  "customer_state": "string"},
    "geolocation": {"geolocation_zip_code_prefix": "int", "geolocation_lat": "double",
                    "geolocation_lng": "double", "geolocation_city": "string",
                    "geolocation_state": "string"},
    "shop_orders": {"order_id": "string", "customer_id": "string", "order_status": "string",
                    "order_purchase_timestamp": "string", "order_approved_at": "string",
                    "order_delivered_carrier_date": "string",
                    "order_delivered_customer_date": "string",
                    "order_estimated_delivery_date": "string"},
    "order_items": {"order_id": "string", "order_item_id": "int", "product_id": "string",
                    "seller_id": "string", "shipping_limit_date": "string", "price": "double",
                    "freight_value": "double"},
    "order_payments": {"order_id": "string", "payment_sequential": "int", "payment_type": "string",
                       "payment_installments": "int", "payment_value": "double"},
    "order_reviews": {"review_id": "string", "order_id": "string", "review_score": "int",
                      "review_comment_title": "string", "review_comment_message": "string",
                      "review_creation_date": "string", "review_answer_timestamp": "string"},
    "products": {"product_id": "string", "product_category_name": "string",
                 "product_name_lenght": "int", "product_description_lenght": "int",
                 "product_photos_qty": "int", "product_weight_g": "double",
                 "product_length_cm": "double", "product_height_cm": "double",
                 "product_width_cm": "double"},
    "sellers": {"seller_id": "string", "seller_zip_code_prefix": "int", "seller_city": "string",
                "seller_state": "string"},
    "product_category_name_translation": {"product_category_name": "string",
                                          "product_category_name_english": "string"},
}


def schema_ddl(name: str) -> str:
    """The raw table's columns as a DDL schema string."""
    return ", ".join(f"`{c}` {t}" for c, t in RAW_SCHEMAS[name].items())


# Column order row position, added on read and dropped before any output.
POSITION = "_pos"


class MissingTableError(FileNotFoundError):
    """A raw table named in the load is absent from its folder."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *, position: bool = False,
               columns: Iterable[str] | None = None, files: Mapping[str, str] | None = None) -> DataFrame:
    """Read one raw table, optionally keeping only ``columns`` and adding ``_pos``.

    ``files`` maps a table to its file's name where that is not ``<name>.parquet``.

    Fails with :class:`MissingTableError` naming the table when it does not exist.
    """
    path = f"{folder.rstrip('/')}/{files[name]}" if name in (files or {}) else table_path(folder, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingTableError(f"raw table '{name}' is missing: {path}") from exc
        raise
    if columns is not None:
        wanted = list(columns)
        missing = [c for c in wanted if c not in df.columns]
        if missing:
            raise ValueError(f"raw table '{name}' lacks columns {missing}")
        df = df.select(*wanted)
    return with_position(df) if position else df


def with_position(df: DataFrame) -> DataFrame:
    """Add ``_pos``: the 1-based position of each row in file order.

    The position is exact and needs no sort: it is the Parquet row index within the
    file plus the number of rows in the files before it (files in path order). A
    single-file table needs no per-file counts at all; otherwise the per-file counts
    form a small table (one row per file), which is broadcast: its size is only known
    once it is counted, and until then Spark would plan to shuffle all rows by file.
    """
    scanned = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    files = df.inputFiles()
    if len(files) <= 1:
        return scanned.withColumn(POSITION, F.col("_row") + F.lit(1)).drop("_file", "_row")
    counts = scanned.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (scanned.join(F.broadcast(offsets), "_file")
            .withColumn(POSITION, F.col("_offset") + F.col("_row") + F.lit(1))
            .drop("_file", "_row", "_offset"))


def read_raw_tables(spark: SparkSession, folder: str, names: Iterable[str] = RAW_TABLES, *,
                    position: bool = False) -> dict[str, DataFrame]:
    """Read several raw tables from one folder; the first missing one fails the load."""
    return {name: read_table(spark, folder, name, position=position) for name in names}
