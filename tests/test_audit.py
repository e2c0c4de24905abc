"""The audit of a stored warehouse, and its column counts, on a small made-up star."""

import pytest

from starforge.plans.audit import column_counts, database_tables, warehouse_audit
from starforge.plans.star import STAR_SCHEMAS, STAR_TABLES


def _star(spark, **ids):
    """Tables with the given ids and nulls elsewhere; each sale names the dimension rows of its own number."""
    def table(name):
        columns = STAR_SCHEMAS[name]
        rows = [tuple(i if n == 0 else (n_sale if c.startswith("id_") else None) for n, (c, _) in enumerate(columns))
                for n_sale, i in enumerate(ids.get(name, [1, 2, 3]), 1)]
        return spark.createDataFrame(rows, ", ".join(f"`{c}` {t}" for c, t in columns))
    return {name: table(name) for name in STAR_TABLES}


def test_column_counts(spark):
    table = spark.createDataFrame([(1, "x"), (2, None), (2, "x"), (None, "")], "id int, `año` string")
    assert sorted(map(tuple, column_counts({"t": table}).collect())) == [("t", "año", 4, 1, 2), ("t", "id", 4, 1, 2)]
