"""Text, time and money column functions against their plain-Python rules."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions import clean_city, clean_state, money, parse_time, parse_time_strict
from starforge.functions.timestamps import seconds_between, to_export_format
from starforge.plans.star import with_export_times
from tests.bruteforce import city, state

# Letters with and without accents, decomposed marks, digits, punctuation, padding and
# control characters.
ALPHABET = st.sampled_from(list("aAbBzZçÇãÃéÉöÖßñ -'3\t\n ̃ \x1cxY.,\x01"))


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_documented_examples(spark):
    got = _apply(spark, clean_city, ["  mogi-guaçu ", "santa bárbara d'oeste", "3rd ave",
                                     "\tRIO ", "", None, "SÃO PAULO\n"])
    assert got == ["Mogi-Guaçu", "Santa Bárbara D'Oeste", "3Rd Ave", "Rio", "", None, "São Paulo"]
    assert _apply(spark, clean_state, [" sp", "rj ", None, ""]) == ["SP", "RJ", None, ""]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=20))
def test_cleaning_matches_python_rule_and_is_idempotent(spark, values):
    cities = _apply(spark, clean_city, values)
    assert cities == [city(v) for v in values]
    assert _apply(spark, clean_city, cities) == cities
    # Upper-casing 'ß' gives 'SS', which no case mapping turns back, so the law that
    # case does not matter is checked on the other letters.
    plain = [v for v in values if "ß" not in v]
    assert _apply(spark, clean_city, [v.upper() for v in plain]) == [city(v) for v in plain]
    assert _apply(spark, clean_state, values) == [state(v) for v in values]


def test_time_parsing(spark):
    texts = ["2017-10-15 00:30:00", "2017-02-30 10:00:00", "0000-00-00 00:00:00", "2017-13-45 10:00:00",
             "2017-01-01", "bad", "NA", "", " 2017-01-01 10:00:00", "2017-01-01T10:00:00", None]
    got = _apply(spark, parse_time, texts)
    assert got == [datetime(2017, 10, 15, 0, 30)] + [None] * 10


def test_strict_parse_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2017-01-01 10:00:00",), (None,), ("bad",)], "s string")
    with pytest.raises(Exception, match="malformed"):
        df.select(parse_time_strict("s")).collect()
    ok = spark.createDataFrame([("2017-01-01 10:00:00",), (None,)], "s string")
    assert [r[0] for r in ok.select(parse_time_strict("s")).collect()] == [datetime(2017, 1, 1, 10), None]


def test_money_rounds_half_up(spark):
    df = spark.createDataFrame([(1.005,), (58.90 + 13.29,), (0.1 + 0.2,), (None,)], "x double")
    assert [r[0] for r in df.select(money("x")).collect()] == [
        Decimal("1.01"), Decimal("72.19"), Decimal("0.30"), None]


def test_time_followed_by_a_line_break_is_not_a_time(spark):
    from starforge.functions.timestamps import parse_time, parse_time_strict

    rows = spark.createDataFrame([("2017-10-15 00:30:00\n",), ("2017-10-15 00:30:00\r\n",)], "t string")
    assert [r[0] for r in rows.select(parse_time("t")).collect()] == [None, None]
    with pytest.raises(Exception, match="malformed"):
        rows.select(parse_time_strict("t")).collect()


def test_times_in_another_format(spark):
    texts = ["31/12/2017 23:59:58", "2017-12-31 23:59:58", "1/2/2018 00:00:00", "31/12/2017 23:59:58\n", None, "30/02/2018 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(to_export_format("t", "dd/MM/yyyy HH:mm:ss")).collect()]
    assert got == ["2017-12-31 23:59:58", None, None, None, None, "2018-02-30 00:00:00"]
    assert rows.limit(1).select(to_export_format(F.lit("07.[h]59:58-2017|12|31"), "HH.[h]mm:ss-yyyy|MM|dd")).first()[0] == "2017-12-31 07:59:58"
    with pytest.raises(ValueError, match="time format"):
        to_export_format("t", "dd/MM/yyyy")


def test_purchase_times_must_be_in_the_format(spark):
    orders = spark.createDataFrame([("31/12/2017 10:00:00", "bad"), (None, None)], "order_purchase_timestamp string, order_approved_at string")
    assert [tuple(r) for r in with_export_times(orders, "dd/MM/yyyy HH:mm:ss").collect()] == [("2017-12-31 10:00:00", None), (None, None)]
    with pytest.raises(Exception, match="malformed purchase time"):
        with_export_times(orders, "yyyy/MM/dd HH:mm:ss").collect()


def test_seconds_between_ignores_time_zones(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:  # clocks there went forward at midnight
        times = (F.lit(t).cast("timestamp_ntz") for t in ("2017-10-14 23:30:00", "2017-10-15 00:30:01"))
        assert spark.range(1).select(seconds_between(*times)).first()[0] == 3601
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
