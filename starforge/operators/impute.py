"""Filling missing numbers with a column median, exact or approximate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Accuracy of the approximate quantiles that bracket an exact median. The quantile
# sketch grows with the accuracy (a few MB per task at this setting) and the bracket
# holds about 4/accuracy of the rows: 400,000 values for ten billion rows.
BRACKET_ACCURACY = 100_000


def without_nan(c: str | Column) -> Column:
    """Treat NaN as missing, as the exports do, so it never counts as a value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def exact_medians(df: DataFrame, columns: Sequence[str], accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """One row with the exact median of each column's non-null values, under the column's name.

    The middle value, or the mean of the two middle values for an even count. All columns share
    two passes, and no task ever holds more than a small slice of a column:

    1. ``percentile_approx`` (bounded sketch, combined map-side) brackets the middle of each column:
       ``lo`` ranks below n/2 and ``hi`` above n/2 + 1.
    2. Values inside [lo, hi] are grouped with their counts, about 4n/accuracy of them at most, and
       all values below ``lo`` are one more group. A running count finds the values at the two middle ranks.
    """
    cells = F.array(*(F.struct(F.lit(i).alias("i"), without_nan(c).cast("double").alias("v")) for i, c in enumerate(columns)))
    values = df.select(F.explode(cells).alias("cell")).select("cell.*").where("v is not null")
    eps = 2.0 / accuracy
    brackets = values.groupBy("i").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("b"))
    # One row per column, so it is always small enough to send to every task.
    grouped = (values.join(F.broadcast(brackets), "i").where(F.col("v") <= F.col("b")[1])
               .groupBy("i", "n", F.when(F.col("v") >= F.col("b")[0], F.col("v")).alias("v")).agg(F.count(F.lit(1)).alias("c")))
    running = Window.partitionBy("i").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = grouped.select("i", "n", "v", "c", F.sum("c").over(running).alias("upto"))

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("upto") - F.col("c") < rank) & (rank <= F.col("upto")), F.col("v")))

    medians = ranked.groupBy("i").agg(((at(F.floor((F.col("n") + 1) / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2).alias("median"))
    return medians.agg(*(F.max(F.when(F.col("i") == i, F.col("median"))).alias(c) for i, c in enumerate(columns)))


def median_fill(df: DataFrame, columns: Sequence[str], *, exact: bool = True,
                accuracy: int = 10_000) -> dict[str, Column]:
    """Return, per column, an expression filling its nulls with the column median.

    The medians are one scalar subquery over ``df`` (all rows, repeats included), so the
    fill stays one lazy plan. ``exact`` gives the middle value, or the mean of the two
    middle values (see :func:`exact_medians`); otherwise ``percentile_approx`` with the
    given accuracy, whose answer is a value of the column within 1/accuracy of the
    true rank.
    """
    if exact:
        medians = exact_medians(df, columns).select(F.struct(*columns)).scalar()
    else:
        stats = [F.percentile_approx(without_nan(c), 0.5, accuracy).alias(c) for c in columns]
        medians = df.select(F.struct(*stats)).scalar()
    return {c: F.coalesce(without_nan(c), medians.getField(c)) for c in columns}
