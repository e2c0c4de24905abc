"""Money and weight values as warehouse decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse type of amounts and weights.
MONEY_TYPE = "decimal(10,2)"
# Largest absolute value a decimal(10,2) column holds, plus one cent.
MONEY_LIMIT = 100_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_cents(c: str | Column) -> Column:
    """Round a double half up to cents without any range limit (decimal(38,2))."""
    return _col(c).cast("decimal(38,2)")


def money(c: str | Column) -> Column:
    """Round a double half up to cents as decimal(10,2); out-of-range values fail."""
    return _col(c).cast(MONEY_TYPE)
