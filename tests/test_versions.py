"""Versioned tables: switching, stopped runs, open readers and going back."""

import pytest
from pyspark.sql import functions as F

from starforge.sources.versions import NoVersionError, VersionedTables


def _tables(spark, n):
    return {"a": spark.range(n), "b": spark.range(10 * n)}


def _seen(tables):
    return {name: table.count() for name, table in tables.items()}


def test_versions_switch_as_a_whole(spark, scratch):
    warehouse = VersionedTables(spark, f"{scratch}/warehouse/")
    with pytest.raises(NoVersionError):
        warehouse.open(["a"])
    assert warehouse.publish(_tables(spark, 1)) == 1
    reader = warehouse.open(["a", "b"])
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish({"a": spark.range(5), "b": spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))})
    assert warehouse.current() == 1 and _seen(warehouse.open(["a", "b"])) == {"a": 1, "b": 10}
    assert warehouse.publish(_tables(spark, 2)) == 2
    assert _seen(warehouse.open(["a", "b"])) == {"a": 2, "b": 20} and _seen(reader) == {"a": 1, "b": 10}
    warehouse.restore(1)
    assert warehouse.current() == 1 and _seen(warehouse.open(["a", "b"], version=2)) == {"a": 2, "b": 20}
    assert warehouse.publish(_tables(spark, 3)) == 3
    assert [mark.version for mark in warehouse.marks()] == [1, 2, 1, 3]
    with pytest.raises(NoVersionError, match="version 9"):
        warehouse.restore(9)
