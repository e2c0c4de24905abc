"""The exact median equals the textbook median whatever the values."""

import itertools
import math
import random
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.operators.impute import exact_medians, median_fill

VALUES = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False),
                            st.sampled_from([0.0, 1.0, 2.5, float("nan")])), max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(VALUES, VALUES)
def test_exact_medians(spark, x, y):
    rows = [(a, b) for a, b in itertools.zip_longest(x, y)]
    got = exact_medians(spark.createDataFrame(rows, "x double, y double"), ["x", "y"]).first()
    for median, values in zip(got, (x, y)):
        clean = [v for v in values if v is not None and not math.isnan(v)]
        if not clean:
            assert median is None
        else:
            assert math.isclose(median, statistics.median(clean), rel_tol=1e-12, abs_tol=1e-12)


def test_narrow_brackets(spark):
    """With thousands of values, most lie outside the bracket and are only counted."""
    pick = random.Random(1)
    values = [pick.choice([pick.gauss(0, 1), float(round(pick.gauss(0, 1)))]) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_medians(df, ["x"], accuracy=100).first()[0] == statistics.median(values)


def test_fill_leaves_values_and_fills_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (3.0, None), (10.0, None), (2.0, None)],
                               "a double, b double")
    fills = median_fill(df, ["a", "b"])
    rows = df.select(fills["a"].alias("a"), fills["b"].alias("b")).collect()
    assert [r["a"] for r in rows] == [1.0, 2.5, 3.0, 10.0, 2.0]
    assert all(r["b"] is None for r in rows)
