"""Exact duplicate handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per distinct row with how many stored rows equal it.

    Grouping by every column combines copies map-side, so a row repeated a great many
    times costs no more than a rare one.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))
