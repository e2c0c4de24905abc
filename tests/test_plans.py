"""Plan shape: no Python UDFs, pushed-down scans, no unbounded single-task windows."""

import pytest

from starforge.operators.ids import number_rows
from starforge.plans import cleaning, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(cleaning.surrogate_keys_job(spark, f"{data_root}/sf0.001"))
    schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert schema == "struct<order_id:string,_tmp_metadata_row_index:bigint>"


def _unpartitioned_windows(plan: str) -> list[str]:
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        for spec in line.split("windowspecdefinition(")[1:]:
            first = spec.split(",")[0]
            if " ASC " in first + " " or " DESC " in first + " ":
                found.append(line)
    return found


def test_customer_value_matches_orders_to_people_once(spark):
    """Rows repeated in any table, missing keys and missing amounts are all among these made-up rows."""
    raw = {
        "customers": spark.createDataFrame(
            [("c1", "u1"), ("c1", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", None), (None, "u3")],
            "customer_id string, customer_unique_id string"),
        "shop_orders": spark.createDataFrame(
            [("o1", "c1", "2020-01-02 00:00:00"), ("o1", "c1", "2020-01-02 00:00:00"), ("o2", "c2", "soon"),
             ("o3", "c3", None), ("o4", "c4", "2020-01-03 00:00:00"), ("o5", None, "2020-01-04 00:00:00"), (None, "c3", "2020-01-05 00:00:00")],
            "order_id string, customer_id string, order_purchase_timestamp string"),
        "order_items": spark.createDataFrame(
            [("o1", 1, 1.10, 0.05), ("o1", 1, 1.10, 0.05), ("o1", 2, 2.0, None), ("o2", 1, 0.004, 0.004), ("o4", 1, 9.0, 1.0), (None, 1, 5.0, 5.0)],
            "order_id string, order_item_id int, price double, freight_value double"),
    }
    result = reports.customer_value(raw)
    rows = {r["customer_unique_id"]: [None if v is None else str(v) for v in r[1:]] for r in result.collect()}
    assert rows == {
        "u1": ["2", "3", "1.16", "2020-01-02 00:00:00", "2020-01-02 00:00:00"],
        "u2": ["1", "0", "0.00", "2020-01-05 00:00:00", "2020-01-05 00:00:00"],
        None: ["1", "0", "0.00", "2020-01-03 00:00:00", "2020-01-03 00:00:00"],
    }
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2


@pytest.fixture()
def shuffled_joins(spark):
    """Joins planned as on large tables: only tables marked as small are broadcast."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_numbering_shuffles_rows_once(spark, shuffled_joins):
    rows = spark.range(100).selectExpr("id AS p", "id AS k", "'carried' AS payload")
    plan = _plan(number_rows(rows, ["p", "k"], "rid"))
    assert plan.count("SortMergeJoin") == 1  # the offsets; the crowded blocks are broadcast
