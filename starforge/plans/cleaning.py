"""Row-level cleaning jobs: text, times, categories, sizes, zip summaries, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import clean_city, clean_state
from starforge.functions.timestamps import parse_time, parse_time_strict
from starforge.operators.dedup import count_copies
from starforge.operators.impute import median_fill
from starforge.plans import duckdb_sql as _q
from starforge.plans.star import SIZE_COLUMNS, translate_categories, zip_summary
from starforge.sources.raw import POSITION, read_table

# Output names of the four product size columns.
SIZE_OUTPUT = {
    "product_weight_g": "weight_g",
    "product_length_cm": "length_cm",
    "product_height_cm": "height_cm",
    "product_width_cm": "width_cm",
}


def normalize_text(customers: DataFrame) -> DataFrame:
    """Customer city title-cased by letter runs and state upper-cased, both stripped."""
    return customers.select(
        "customer_id",
        clean_city("customer_city").alias("city_clean"),
        clean_state("customer_state").alias("state_clean"),
    )


def parse_order_times(orders: DataFrame) -> DataFrame:
    """The five order times as timestamp_ntz: purchase strictly, the rest leniently."""
    return orders.select(
        "order_id", "order_status",
        parse_time_strict("order_purchase_timestamp", "purchase time").alias("purchased_at"),
        parse_time("order_approved_at").alias("approved_at"),
        parse_time("order_delivered_carrier_date").alias("carrier_at"),
        parse_time("order_delivered_customer_date").alias("delivered_at"),
        parse_time("order_estimated_delivery_date").alias("estimated_at"),
    )


def fill_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    return translate_categories(products, translation).select(
        "product_id", "category_source", "category_english")


def impute_product_sizes(products: DataFrame, exact: bool = True) -> DataFrame:
    """Nulls in weight and the three sizes replaced by the column median.

    ``exact=False`` uses an approximate median whose rank is within 0.01% of n/2 and
    whose aggregation buffer stays bounded however large the table grows.
    """
    fills = median_fill(products, list(SIZE_COLUMNS), exact=exact)
    return products.select("product_id", *[fills[c].alias(SIZE_OUTPUT[c]) for c in SIZE_COLUMNS])


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    return zip_summary(geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"), "lat", "lng",
        "first_city", "first_state")


def surrogate_keys(orders: DataFrame) -> DataFrame:
    """Each orders row with its 1-based file position as a stable, gap-free id."""
    return orders.select(F.col(POSITION).alias("row_id"), "order_id")


def geolocation_dedup(geolocation: DataFrame) -> DataFrame:
    return count_copies(geolocation)


# ---------------------------------------------------------------- jobs on a raw folder

def normalize_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_text(read_table(spark, folder, "customers"))


def parse_order_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_order_times(read_table(spark, folder, "shop_orders"))


def fill_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_categories(read_table(spark, folder, "products"),
                           read_table(spark, folder, "product_category_name_translation"))


def impute_product_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    return impute_product_sizes(read_table(spark, folder, "products"))


def approx_median_imputation_job(spark: SparkSession, folder: str) -> DataFrame:
    return impute_product_sizes(read_table(spark, folder, "products"), exact=False)


def zip_centroids_job(spark: SparkSession, folder: str) -> DataFrame:
    return zip_centroids(read_table(spark, folder, "geolocation", position=True))


def surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return surrogate_keys(read_table(spark, folder, "shop_orders", position=True))


def geolocation_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return geolocation_dedup(read_table(spark, folder, "geolocation"))


# ---------------------------------------------------------------- DuckDB restatements

NORMALIZE_TEXT_SQL = f"""SELECT customer_id, {_q.city('customer_city')} AS city_clean,
       {_q.state('customer_state')} AS state_clean FROM customers"""

PARSE_ORDER_TIMES_SQL = f"""SELECT order_id, order_status,
       {_q.time('order_purchase_timestamp')} AS purchased_at,
       {_q.time('order_approved_at')} AS approved_at,
       {_q.time('order_delivered_carrier_date')} AS carrier_at,
       {_q.time('order_delivered_customer_date')} AS delivered_at,
       {_q.time('order_estimated_delivery_date')} AS estimated_at
FROM shop_orders"""

FILL_CATEGORIES_SQL = """SELECT p.product_id, coalesce(p.product_category_name, 'sin_categoria') AS category_source,
       coalesce(t.product_category_name_english, 'uncategorized') AS category_english
FROM products p LEFT JOIN product_category_name_translation t
  ON t.product_category_name = p.product_category_name"""

IMPUTE_PRODUCT_SIZES_SQL = """SELECT product_id,
  coalesce(product_weight_g, (SELECT median(product_weight_g) FROM products)) AS weight_g,
  coalesce(product_length_cm, (SELECT median(product_length_cm) FROM products)) AS length_cm,
  coalesce(product_height_cm, (SELECT median(product_height_cm) FROM products)) AS height_cm,
  coalesce(product_width_cm, (SELECT median(product_width_cm) FROM products)) AS width_cm
FROM products"""

GEOLOCATION_DEDUP_SQL = """SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state, count(*) AS copies
FROM geolocation GROUP BY ALL"""
