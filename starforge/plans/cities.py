"""One agreed spelling per city, so that reports by city don't split over accents, case and hyphens."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.text import clean_city, clean_state
from starforge.plans import duckdb_sql as _q
from starforge.sources.raw import read_table

# Table -> its city and state columns.
CITY_COLUMNS = {
    "customers": ("customer_city", "customer_state"),
    "sellers": ("seller_city", "seller_state"),
    "geolocation": ("geolocation_city", "geolocation_state"),
}
BETWEEN_WORDS = re.compile(r"[\W_]+")


def matching_key(name: str) -> str:
    """What two spellings of one name share: no accents, no case, words separated by one space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return BETWEEN_WORDS.sub(" ", letters.lower()).strip()


def _matching_keys(names: pd.Series) -> pd.Series:
    return names.map(matching_key)


def city_spellings(places: DataFrame) -> DataFrame:
    """Per cleaned spelling of a city in ``places`` (city, state): its rows and the agreed spelling.

    Spellings with one matching key in one state are one city. The agreed spelling is the one with the
    most rows; ties go to the first in code-point order. Rows without a state or a city, or whose
    city has no letter or digit, are left out.

    Rows are counted before they are cleaned, and only different spellings are given keys, so
    the slow steps run over the vocabulary of names, not over the rows.
    """
    raw = places.groupBy("city", "state").agg(F.count(F.lit(1)).alias("rows"))
    spelled = (raw.select(clean_state("state").alias("estado"), clean_city("city").alias("ciudad"), "rows")
               .where("estado != '' and ciudad is not null")
               .groupBy("estado", "ciudad").agg(F.sum("rows").alias("spelling_rows")))
    keyed = spelled.withColumn("_key", F.pandas_udf(_matching_keys, "string")("ciudad")).where("_key != ''")
    # A city has few spellings, however many rows name it.
    most_rows_first = Window.partitionBy("estado", "_key").orderBy(F.desc("spelling_rows"), "ciudad")
    return keyed.select("estado", "ciudad", F.first("ciudad").over(most_rows_first).alias("agreed_city"), "spelling_rows")


def city_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    places = [read_table(spark, folder, table).select(F.col(city).alias("city"), F.col(state).alias("state"))
              for table, (city, state) in CITY_COLUMNS.items()]
    return city_spellings(reduce(DataFrame.union, places))


CITY_SPELLINGS_SQL = f"""
WITH places AS (
  SELECT customer_city AS city, customer_state AS state FROM customers
  UNION ALL SELECT seller_city, seller_state FROM sellers
  UNION ALL SELECT geolocation_city, geolocation_state FROM geolocation),
spelled AS (SELECT {_q.state('state')} AS estado, {_q.city('city')} AS ciudad, count(*) AS n FROM places GROUP BY 1, 2),
keyed AS (SELECT *, trim(regexp_replace(lower(strip_accents(ciudad)), '[^\\pL\\pN]+', ' ', 'g')) AS k
          FROM spelled WHERE estado != '' AND ciudad IS NOT NULL)
SELECT estado, ciudad, first_value(ciudad) OVER (PARTITION BY estado, k ORDER BY n DESC, ciudad) AS agreed_city, n AS spelling_rows
FROM keyed WHERE k != ''"""
