"""CSV exports and staging folders.

Raw CSV exports quote text with double quotes, double inner quotes, keep line breaks
inside quoted fields and write nulls as empty fields. Reading binds columns by header
name, keeps every other text exactly (no trimming) and turns the standard null tokens
into nulls. Staged tables are written the same way, one folder of part files per
table, with timestamps as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Whole-field texts read as null, as common data-frame CSV readers do.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
               "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "nullValue": "",
}

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "enforceSchema": "false",  # a file whose header differs from the first one's fails the read
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write ``df`` as a header CSV folder, replacing whatever the folder held."""
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(path)


def null_tokens_to_null(c: str) -> F.Column:
    """The column as text, null when its whole text is one of :data:`NULL_TOKENS`."""
    col = F.col(f"`{c}`")
    return F.when(~col.isin(*NULL_TOKENS), col)


def read_csv_text(spark: SparkSession, path: str, *, multiline: bool = True, keep_empty: bool = False) -> DataFrame:
    """Read a header CSV folder or file with every column as raw text.

    ``multiline`` allows quoted line breaks; such a file is read by one task, so
    large exports should be split into several files. ``keep_empty`` keeps a quoted empty
    text, which otherwise is null like an empty field.
    """
    opts = dict(_READ_OPTIONS, multiLine=str(multiline).lower())
    if keep_empty:
        opts["nullValue"] = "\0"  # what an empty field is taken for; no text holds it
    return spark.read.options(**opts).csv(path)


def read_csv_typed(spark: SparkSession, path: str, columns: Mapping[str, str], *,
                   multiline: bool = True, lenient: Mapping[str, str] | None = None,
                   null_tokens: bool = True) -> DataFrame:
    """Read a header CSV export binding ``columns`` (name -> Spark type) by header name.

    Null tokens become null, unless ``null_tokens`` is off (a staged table quotes empty
    text, which tells it from null, and may hold a text such as ``NA``). Then each column is cast; a value that does not cast
    fails the read, except for columns named in ``lenient``, which are converted with
    the given expression builder name ('try' casts, 'time' parses leniently).
    Integers written as decimals (``12.0``) are read through a decimal.
    """
    from starforge.functions.timestamps import parse_time

    raw = read_csv_text(spark, path, multiline=multiline, keep_empty=not null_tokens)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV export {path} lacks columns {missing}")
    lenient = dict(lenient or {})
    out = []
    for name, dtype in columns.items():
        text = null_tokens_to_null(name) if null_tokens else F.col(f"`{name}`")
        if lenient.get(name) == "time":
            value = parse_time(text)
        elif dtype in ("int", "bigint", "smallint", "long"):
            value = text.cast("decimal(38,10)").cast(dtype)
        elif dtype == "string":
            value = text
        elif lenient.get(name) == "try":
            value = text.try_cast(dtype)
        else:
            value = text.cast(dtype)
        out.append(value.alias(name))
    return raw.select(*out)


def read_raw_csv(spark: SparkSession, path: str, table: str, *, multiline: bool = True) -> DataFrame:
    """Read a raw table exported as CSV, columns bound by header name and typed.

    Extra columns in the export are ignored; a missing column fails the read.
    """
    from starforge.sources.raw import RAW_SCHEMAS

    return read_csv_typed(spark, path, RAW_SCHEMAS[table], multiline=multiline)


def with_csv_position(df: DataFrame) -> DataFrame:
    """Add ``_pos`` (1-based file order) to a DataFrame read straight from CSV files.

    CSV has no row index, but inside one file block a scan task yields rows in file
    order, and ``monotonically_increasing_id`` taken at the scan counts them without
    gaps. A row's position is therefore the rows of earlier (file, block) pairs plus
    its distance from the block's first id. Per-block counts form a small table (one
    row per block), which is broadcast so that the rows themselves stay in place. The ids are taken before any filter, and the
    scan's split of files into tasks is fixed by the file listing, so a rerun or a
    recomputed task gives the same positions.
    """
    scanned = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_mid"))
    blocks = scanned.groupBy("_file", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    from starforge.sources.raw import POSITION

    return (scanned.join(F.broadcast(offsets), ["_file", "_block"])
            .withColumn(POSITION, F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1))
            .drop("_file", "_block", "_mid", "_first", "_offset"))


def read_raw_csv_table(spark: SparkSession, folder: str, name: str, *, position: bool = False,
                       files: Mapping[str, str] | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """One raw table from a folder of CSV exports (``<name>.csv`` unless ``files`` maps
    the table to another file name), typed and bound by header name; optionally with
    ``_pos``. A missing file fails naming the table."""
    from pyspark.errors import AnalysisException

    from starforge.sources.raw import RAW_SCHEMAS, MissingTableError

    path = f"{folder.rstrip('/')}/{(files or {}).get(name, name + '.csv')}"
    try:
        text = read_csv_text(spark, path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingTableError(f"raw table '{name}' is missing: {path}") from exc
        raise
    if position:
        text = with_csv_position(text)
    wanted = columns or list(RAW_SCHEMAS[name])
    missing = [c for c in wanted if c not in text.columns]
    if missing:
        raise ValueError(f"CSV export {path} lacks columns {missing}")
    typed = []
    for c in wanted:
        dtype = RAW_SCHEMAS[name][c]
        value = null_tokens_to_null(c)
        if dtype in ("int", "bigint"):
            value = value.cast("decimal(38,10)").cast(dtype)
        elif dtype != "string":
            value = value.cast(dtype)
        typed.append(value.alias(c))
    from starforge.sources.raw import POSITION

    return text.select(*typed, *([POSITION] if position else []))
