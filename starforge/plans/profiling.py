"""Profiles of the raw tables: shapes, types, nulls, repeats, distinct counts, skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.topk import top_k_per_group
from starforge.sources.raw import POSITION, RAW_SCHEMAS, RAW_TABLES, read_raw_tables, read_table

TOTAL_ROW = "*total*"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count (repeats counted), column_count as stored."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()])


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, columns holding nulls and rows repeating an earlier row.

    One shuffle per table: rows are grouped by all their columns (copies combine
    map-side), and the row, repeat and per-column null counts all come from the
    grouped counts.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        nulls = [F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)).alias(f"_null{i}")
                 for i, c in enumerate(cols)]
        stats = grouped.agg(F.sum("_n").alias("row_count"),
                            F.sum(F.col("_n") - 1).alias("duplicate_rows"), *nulls)
        null_columns = reduce(lambda a, b: a + b,
                              [F.when(F.col(f"_null{i}") > 0, 1).otherwise(0) for i in range(len(cols))])
        frames.append(stats.select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            F.lit(len(cols)).cast("int").alias("column_count"),
            null_columns.cast("int").alias("null_columns"),
            F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows")))
    return _union(frames)


def column_types(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every column with its 1-based position and Spark SQL type, from the stored schema."""
    rows = [(name, i + 1, col, dtype)
            for name, df in tables.items() for i, (col, dtype) in enumerate(df.dtypes)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count per column (zero included) plus a '*total*' row per table."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("null_count"))
                 for i, c in enumerate(cols)]
        total = reduce(lambda a, b: a + b, [F.col(f"_c{i}") for i in range(len(cols))])
        pairs.append(F.struct(F.lit(TOTAL_ROW).alias("column_name"), total.alias("null_count")))
        frames.append(counts.select(F.explode(F.array(*pairs)).alias("p")).select(
            F.lit(name).alias("table_name"), "p.column_name",
            F.col("p.null_count").cast("long").alias("null_count")))
    return _union(frames)


def approx_distinct_profile(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per column, with exact rows.

    Each non-null value is first reduced to its 64-bit xxhash (text hashed exactly, so
    values differing in case or padding stay apart); the table is then unpivoted to
    (column, hash) rows inside its scan tasks and aggregated per column into a
    DataSketches HLL sketch with 2**lg_k buckets (relative standard error about
    1.04 / 2**(lg_k/2), 0.8% for the default; exact while a column has few values).
    Sketches combine map-side, so one compact sketch per column and task crosses the
    shuffle, however many distinct values exist.
    """
    frames = []
    for name, df in tables.items():
        hashed = df.select(*[F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias(c)
                             for c in df.columns])
        long = hashed.unpivot([], list(df.columns), "column_name", "_h")
        frames.append(long.groupBy("column_name").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("_h", lg_k)).cast("double").alias("distinct_estimate"),
            F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "column_name", "distinct_estimate", "rows"))
    return _union(frames)


def preview_rows(orders: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows in file order: a filter on the file position, not a sort."""
    cols = [c for c in orders.columns if c != POSITION]
    return orders.where(F.col(POSITION) <= n).select(F.col(POSITION).cast("int").alias("position"), *cols)


# (source name, table, column) of the main join keys watched for skew.
SKEW_KEYS = (
    ("geolocation.geolocation_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("customers.customer_zip_code_prefix", "customers", "customer_zip_code_prefix"),
    ("order_items.product_id", "order_items", "product_id"),
    ("order_items.seller_id", "order_items", "seller_id"),
    ("order_items.order_id", "order_items", "order_id"),
)


def key_skew_profile(tables: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of each join key, with their share of rows."""
    frames = []
    for source, table, column in SKEW_KEYS:
        df = tables[table]
        counts = (df.groupBy(F.col(column).cast("string").alias("key_value"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        total = df.select(F.count(F.lit(1))).scalar()
        frames.append(counts.select(F.lit(source).alias("source"), "key_value", "rows",
                                    (F.col("rows") / total).alias("share")))
    ranked = top_k_per_group(_union(frames), ["source"],
                             [F.desc("rows"), F.asc_nulls_last("key_value")], k,
                             tiebreak=["key_value"])
    return ranked.select("source", "rank", "key_value", "rows", "share")


# ---------------------------------------------------------------- jobs on a raw folder

def raw_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_shapes(read_raw_tables(spark, folder))


def table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_profile(read_raw_tables(spark, folder))


def column_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_types(spark, read_raw_tables(spark, folder))


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(read_raw_tables(spark, folder))


def approx_distinct_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_profile(read_raw_tables(spark, folder))


def leading_files(spark: SparkSession, df: DataFrame, rows: int) -> list[str]:
    """The fewest leading files (in path order) that hold at least ``rows`` rows.

    Parquet row counts come from file footers, so this reads no column data.
    """
    chosen, have = [], 0
    for path in sorted(df.inputFiles()):
        chosen.append(path)
        have += spark.read.parquet(path).count()
        if have >= rows:
            break
    return chosen


def preview_rows_job(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` orders rows, reading only the leading files that hold them."""
    from starforge.sources.raw import with_position

    orders = read_table(spark, folder, "shop_orders")
    head = spark.read.parquet(*leading_files(spark, orders, n))
    return preview_rows(with_position(head), n)


def key_skew_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("geolocation", "customers", "order_items")
    return key_skew_profile(read_raw_tables(spark, folder, names))


# ---------------------------------------------------------------- DuckDB restatements

RAW_EXTRACT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS column_count"
    for t in RAW_TABLES)

KEY_SKEW_PROFILE_SQL = "WITH counts AS (" + " UNION ALL ".join(
    f"SELECT '{source}' AS source, CAST({column} AS VARCHAR) AS key_value, count(*) AS rows, "
    f"count(*) / (SELECT count(*) FROM {table}) AS share FROM {table} GROUP BY 2"
    for source, table, column in SKEW_KEYS) + """),
ranked AS (SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY rows DESC, key_value ASC NULLS LAST) AS INTEGER) AS rank,
                  key_value, rows, share FROM counts)
SELECT * FROM ranked WHERE rank <= 5"""


def raw_exploration(tables: dict[str, DataFrame]) -> DataFrame:
    """The exploration report as rows: shapes, null columns, repeats and orphan keys.

    Columns: section, subject, measure, value. Sections: 'profile' (per table: rows,
    columns, columns with nulls, repeated rows), 'nulls' (per table.column holding
    nulls: its null count) and 'orphans' (per relation: missing distinct keys).
    """
    from starforge.plans.checks import orphan_audit

    profile = table_profile(tables)
    measures = ("row_count", "column_count", "null_columns", "duplicate_rows")
    shape = profile.select(F.explode(F.array(*[
        F.struct(F.lit("profile").alias("section"), F.col("table_name").alias("subject"),
                 F.lit(m).alias("measure"), F.col(m).cast("long").alias("value"))
        for m in measures])).alias("r")).select("r.*")
    nulls = (null_profile(tables).where((F.col("null_count") > 0) & (F.col("column_name") != TOTAL_ROW))
             .select(F.lit("nulls").alias("section"),
                     F.concat_ws(".", "table_name", "column_name").alias("subject"),
                     F.lit("null_count").alias("measure"), F.col("null_count").alias("value")))
    orphans = orphan_audit(tables).select(
        F.lit("orphans").alias("section"), F.col("check").alias("subject"),
        F.lit("missing_keys").alias("measure"), F.col("missing_keys").alias("value"))
    return shape.unionByName(nulls).unionByName(orphans)


def raw_exploration_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_exploration(read_raw_tables(spark, folder))


def _null_count_sql(column: str) -> str:
    return f'(count(*) - count("{column}"))'


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(cols)} AS INTEGER) AS column_count, "
    f"CAST({' + '.join(f'CAST({_null_count_sql(c)} > 0 AS INTEGER)' for c in cols)} AS INTEGER) AS null_columns, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}"
    for t, cols in RAW_SCHEMAS.items())

NULL_PROFILE_SQL = " UNION ALL ".join(
    " UNION ALL ".join(
        [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_null_count_sql(c)} AS null_count FROM {t}"
         for c in cols]
        + [f"SELECT '{t}' AS table_name, '{TOTAL_ROW}' AS column_name, "
           f"CAST({' + '.join(_null_count_sql(c) for c in cols)} AS BIGINT) AS null_count FROM {t}"])
    for t, cols in RAW_SCHEMAS.items())
