from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from shoplake.functions import commerce, dates, numbers, text
from tests.rows import evaluate


def test_trim_upper_strips_leading_and_trailing_unicode_whitespace(spark):
    inputs = ["\t completed \n", "\xa0in  stock\N{IDEOGRAPHIC SPACE}", " ", None]
    assert evaluate(spark, "s string", inputs, text.trim_upper("s")) == [
        "COMPLETED",
        "IN  STOCK",
        "",
        None,
    ]


def test_full_name_skips_null_parts(spark):
    inputs = [("A", "B"), ("A", None), (None, " B "), (None, None)]
    assert evaluate(spark, "a string, b string", inputs, text.full_name("a", "b")) == [
        "A B",
        "A",
        "B",
        "",
    ]


def test_age_group_uses_365_day_years(spark):
    birth_dates = ["2007-01-06", "2007-01-07", "2030-01-01", "1901-01-01", None]
    groups = evaluate(
        spark, "born date", birth_dates, commerce.age_group("born", date(2025, 1, 1))
    )
    assert groups == ["18-24", "Under 18", "Under 18", "65+", "Unknown"]


def test_margin_is_zero_without_a_positive_price(spark):
    inputs = [(100, 60), (100, None), (0, 5), (-1, 5), (None, 5), (50, 75)]
    margin = commerce.percent_below_price(F.col("price"), F.col("cost"))
    assert evaluate(
        spark, "price decimal(18,2), cost decimal(18,2)", inputs, margin
    ) == [40, None, 0, 0, 0, -50]


def test_active_statuses_ignore_case_and_padding(spark):
    statuses = ["available", " active ", "out_of_stock", None]
    assert evaluate(spark, "s string", statuses, commerce.is_active_product("s")) == [
        True,
        True,
        False,
        False,
    ]


def test_prorate_rounds_half_away_from_zero_without_precision_loss(spark):
    just_under_half = (10**10 - 1, 10**10 + 1, 2 * 10**20)
    cases = [
        (numerator, 1, denominator)
        for numerator in range(-7, 8)
        for denominator in (-4, -2, 2, 3)
    ] + [just_under_half]
    with localcontext(prec=60):
        expected = [
            int((Decimal(a * b) / c).quantize(1, ROUND_HALF_UP)) for a, b, c in cases
        ]
    prorated = numbers.prorate(F.col("a"), F.col("b"), F.col("c"))
    actual = evaluate(
        spark,
        "a bigint, b bigint, c decimal(38,0)",
        [*cases, (1, 1, 0), (10**18, 10**18, 1)],
        prorated,
    )
    assert actual == [*expected, None, None]


def test_date_key_and_is_date_in(spark):
    timestamps = ["2024-02-29 23:59:59", "1970-01-01", None]
    assert evaluate(spark, "t timestamp_ntz", timestamps, dates.date_key("t")) == [
        20240229,
        19700101,
        None,
    ]
    assert evaluate(
        spark, "t timestamp_ntz", timestamps, dates.is_date_in("t", [date(2024, 2, 29)])
    ) == [True, False, False]


def test_timestamp_functions_ignore_session_timezone_in_dst_gap(spark):
    assert evaluate(
        spark, "t timestamp_ntz", ["2024-03-10 02:30"], dates.hour_start("t")
    ) == ["2024-03-10 02:00:00"]
    duration = dates.seconds_between(F.col("a"), F.col("b"))
    inputs = [("2024-03-10 01:00", "2024-03-10 04:00:00.25")]
    assert evaluate(spark, "a timestamp_ntz, b timestamp_ntz", inputs, duration) == [
        pytest.approx(10800.25)
    ]


def test_epoch_seconds_and_timezone_aware_literals_convert_to_utc(spark):
    timestamps = evaluate(
        spark, "s bigint", [0, 1710037800, 2**62], dates.from_epoch_seconds(F.col("s"))
    )
    assert timestamps == ["1970-01-01 00:00:00", "2024-03-10 02:30:00", None]
    aware_datetime = datetime(2024, 1, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    assert evaluate(
        spark, "s bigint", [0], dates.timestamp_ntz_literal(aware_datetime)
    ) == ["2024-01-01 00:00:00"]
