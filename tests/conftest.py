"""Shared fixtures: one local session for the whole run, and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from starforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("starforge-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="starforge-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="starforge-test-")


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write each (schema, rows) as one single-file Parquet table under ``folder``."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    for name, (schema, rows) in tables.items():
        df = spark.createDataFrame(rows, schema)
        arrow = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
        arrow = arrow.cast(_arrow_schema(df.schema))
        pq.write_table(arrow, f"{folder}/{name}.parquet")
    return folder


def _arrow_schema(schema):
    import pyarrow as pa
    from pyspark.sql import types as T

    mapping = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
               T.DoubleType: pa.float64()}
    return pa.schema([pa.field(f.name, mapping[type(f.dataType)]) for f in schema.fields])
