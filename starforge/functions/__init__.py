"""Column expressions: text cleaning, timestamp parsing and money rounding.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from starforge.functions.money import money, money_cents
from starforge.functions.text import clean_city, clean_state, strip_unicode, title_runs
from starforge.functions.timestamps import parse_time, parse_time_strict

__all__ = [
    "clean_city", "clean_state", "strip_unicode", "title_runs",
    "parse_time", "parse_time_strict", "money", "money_cents",
]
