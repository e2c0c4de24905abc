"""Profiles and position-based jobs against plain pandas versions."""

import math

import pandas as pd
import pytest

from starforge.plans import cleaning, profiling, reports
from starforge.sources.raw import RAW_TABLES, read_raw_tables

SCALES = ["odd", "sf0.01"]


def _pd(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _n(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.mark.parametrize("scale", SCALES)
def test_table_and_null_profiles(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    prof = {r["table_name"]: r for r in profiling.table_profile_job(spark, folder).collect()}
    nulls = {(r["table_name"], r["column_name"]): r["null_count"]
             for r in profiling.null_profile_job(spark, folder).collect()}
    for name in RAW_TABLES:
        df = _pd(folder, name)
        r = prof[name]
        assert r["row_count"] == len(df)
        assert r["column_count"] == len(df.columns)
        assert r["null_columns"] == int((df.isna().sum() > 0).sum())
        assert r["duplicate_rows"] == int(df.duplicated().sum())
        for c in df.columns:
            assert nulls[(name, c)] == int(df[c].isna().sum())
        assert nulls[(name, profiling.TOTAL_ROW)] == int(df.isna().sum().sum())


def test_duplicates_with_nulls_compare_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    row = profiling.table_profile({"t": df}).collect()[0]
    assert (row["row_count"], row["duplicate_rows"], row["null_columns"]) == (4, 2, 1)


@pytest.mark.parametrize("scale", SCALES)
def test_column_types_preview_and_row_ids(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    types = profiling.column_types_job(spark, folder).collect()
    orders = _pd(folder, "shop_orders")
    got = [(r["position"], r["column_name"], r["data_type"]) for r in types if r["table_name"] == "shop_orders"]
    assert got == [(i + 1, c, "string") for i, c in enumerate(orders.columns)]
    preview = profiling.preview_rows_job(spark, folder).orderBy("position").collect()
    assert [r["order_id"] for r in preview] == list(orders.order_id[:3])
    ids = cleaning.surrogate_keys_job(spark, folder).orderBy("row_id").collect()
    assert [r["row_id"] for r in ids] == list(range(1, len(orders) + 1))
    assert [r["order_id"] for r in ids] == list(orders.order_id)


@pytest.mark.parametrize("scale", SCALES)
def test_zip_centroids_first_seen(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    geo = _pd(folder, "geolocation")
    geo = geo[geo.geolocation_zip_code_prefix.notna()]
    want = {}
    for z, grp in geo.groupby("geolocation_zip_code_prefix", sort=False):
        cities = [c for c in grp.geolocation_city if _n(c) is not None]
        states = [s for s in grp.geolocation_state if _n(s) is not None]
        want[int(z)] = (grp.geolocation_lat.mean(), grp.geolocation_lng.mean(),
                        cities[0] if cities else None, states[0] if states else None)
    got = {r["zip_prefix"]: r for r in cleaning.zip_centroids_job(spark, folder).collect()}
    assert set(got) == set(want)
    for z, (lat, lng, c, s) in want.items():
        r = got[z]
        assert math.isclose(r["lat"], lat, rel_tol=1e-9) and math.isclose(r["lng"], lng, rel_tol=1e-9)
        assert (r["first_city"], r["first_state"]) == (c, s)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_profiles_stay_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    est = {(r["table_name"], r["column_name"]): r for r in profiling.approx_distinct_profile_job(spark, folder).collect()}
    for name in RAW_TABLES:
        df = _pd(folder, name)
        for c in df.columns:
            exact = df[c].dropna().nunique()
            r = est[(name, c)]
            assert r["rows"] == len(df)
            assert abs(r["distinct_estimate"] - exact) <= 0.05 * exact + 1e-9
    products = _pd(folder, "products")
    approx = cleaning.approx_median_imputation_job(spark, folder).toPandas()
    for raw_col, out_col in cleaning.SIZE_OUTPUT.items():
        values = sorted(products[raw_col].dropna())
        fills = set(approx[out_col][products[raw_col].isna().values])
        if not values:
            continue
        assert len(fills) <= 1
        for f in fills:
            ranks = [i for i, v in enumerate(values, start=1) if v == f]
            assert ranks and min(abs(r - len(values) / 2) for r in ranks) <= 0.01 * len(values) + 1


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantiles_rank_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    tables = read_raw_tables(spark, folder, ["order_items", "products", "product_category_name_translation"])
    cats = {r["product_id"]: r["categoria"] for r in reports._product_categories(tables).collect()}
    items = _pd(folder, "order_items")
    groups = {}
    for pid, price in zip(items.product_id, items.price):
        if _n(price) is not None and pid in cats:
            groups.setdefault(cats[pid], []).append(price)
    got = {r["categoria"]: r for r in reports.approx_price_quantiles_job(spark, folder).collect()}
    assert set(got) == set(groups)
    for cat, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert got[cat]["item_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(prices, start=1) if v == got[cat][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_preview_reads_only_leading_files(spark, tmp_path, data_root):
    src = spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet")
    folder = tmp_path / "shop_orders.parquet"
    rows = src.collect()
    for k in range(3):
        part = spark.createDataFrame(rows[k * 2:(k + 1) * 2] if k < 2 else rows[4:], src.schema)
        part.coalesce(1).write.parquet(str(folder / f"chunk={k}"))
    got = profiling.preview_rows_job(spark, str(tmp_path)).orderBy("position").collect()
    assert [r["order_id"] for r in got] == [r["order_id"] for r in rows[:3]]
    assert [r["position"] for r in got] == [1, 2, 3]
