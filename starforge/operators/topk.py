"""Top-k rows per group without gathering a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread: int = 64,
                    tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..k.

    Two rounds: rows are first ranked within (group, hash bucket of ``tiebreak``
    columns) and cut to ``k``; the survivors - at most ``spread * k`` per group - are
    ranked again within the group. A group with many rows (a busy quarter, a key that
    holds a third of the table) is thus spread over ``spread`` window partitions
    instead of sorted in one task. ``order`` must be a total order within a group.
    """
    group_cols = [F.col(c) for c in group]
    if tiebreak:
        bucket = F.pmod(F.hash(*[F.col(c) for c in tiebreak]), F.lit(spread))
        first = Window.partitionBy(*group_cols, bucket).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(first)).where(F.col("_r1") <= k).drop("_r1")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
