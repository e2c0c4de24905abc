"""Plain pandas versions of the star, written straight from its row-level rules.

They run on one machine and serve only as a check of the Spark jobs on small tables.
"""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import regex

STRIP_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
TIME_SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
RUN = regex.compile(r"\p{L}+|\P{L}+")


def strip(s):
    return None if s is None else s.strip(STRIP_CHARS)


def title(s):
    if s is None:
        return None
    out = []
    for run in RUN.findall(s):
        if regex.match(r"\p{L}", run):
            out.append(run[0].title() + run[1:].lower())
        else:
            out.append(run)
    return "".join(out)


def city(s):
    return title(strip(s))


def state(s):
    s = strip(s)
    return None if s is None else s.upper()


def parse(s):
    if s is None or not isinstance(s, str) or not TIME_SHAPE.fullmatch(s):
        return None
    try:
        return pd.Timestamp(s).to_pydatetime()
    except ValueError:
        return None


def money(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")
