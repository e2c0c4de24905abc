"""First non-null value of a column in source order, as a partial aggregate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(value: str | Column, position: str | Column) -> Column:
    """The value of the earliest row (smallest position) whose value is not null.

    ``min_by`` skips rows whose ordering is null, so masking the position of null
    values makes it pick the first non-null value. It is a declarative aggregate, so
    Spark combines it map-side before the shuffle: a key holding a large share of the
    rows costs no more than any other key.
    """
    value = F.col(value) if isinstance(value, str) else value
    position = F.col(position) if isinstance(position, str) else position
    return F.min_by(value, F.when(value.isNotNull(), position))
