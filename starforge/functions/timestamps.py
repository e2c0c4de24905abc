"""Parsing exported time text into zone-less timestamps.

Times are exported as ``yyyy-MM-dd HH:mm:ss`` text. A text is a valid time only when it
has exactly that shape and names a real calendar time; it is read as
``timestamp_ntz`` so no session time zone can shift it (a zoned parse moves times that
fall into a daylight-saving gap).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact export shape of a time text; unlike $, \z does not allow a line break after it.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# How exports write times unless told otherwise, and the fields that every time format must hold.
EXPORT_FORMAT = "yyyy-MM-dd HH:mm:ss"
FORMAT_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Lenient parse: any text that is not a valid time becomes null."""
    c = _col(c)
    return F.when(c.rlike(TIME_SHAPE), c.try_cast("timestamp_ntz"))


def parse_time_strict(c: str | Column, what: str = "time") -> Column:
    """Strict parse: null stays null, and any other invalid text fails the job."""
    c = _col(c)
    parsed = parse_time(c)
    return (F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: '"), c, F.lit("'")))))


def to_export_format(c: str | Column, time_format: str) -> Column:
    """Text in ``time_format`` rewritten as ``yyyy-MM-dd HH:mm:ss``; any other text becomes null.

    The format holds each of yyyy, MM, dd, HH, mm and ss once, in any order, with any other characters
    around them. Fields only change places, so no time zone matters, and equal times keep equal texts.
    """
    parts = re.findall("yyyy|MM|dd|HH|mm|ss|.", time_format, re.DOTALL)
    places = [part for part in parts if part in FORMAT_FIELDS]
    if sorted(places) != sorted(FORMAT_FIELDS):
        raise ValueError(f"time format '{time_format}' must hold each of {', '.join(FORMAT_FIELDS)} once")
    shape = "".join(f"([0-9]{{{FORMAT_FIELDS[part]}}})" if part in FORMAT_FIELDS else rf"\x{{{ord(part):x}}}" for part in parts)
    written = re.sub("|".join(FORMAT_FIELDS), lambda field: f"${{{field[0]}}}", EXPORT_FORMAT)
    for number, part in enumerate(places, 1):
        written = written.replace(f"${{{part}}}", f"${number}")
    c = _col(c)
    return F.when(c.rlike(rf"^{shape}\z"), F.regexp_replace(c, rf"^{shape}\z", written))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one zone-less time to another, whatever the session's time zone."""
    in_day = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.datediff(end, start).cast("long") * 86400 + in_day(end) - in_day(start)
