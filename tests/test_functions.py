"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quireflow.functions import numbers, text, times


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def test_to_cents_uses_float_arithmetic_and_rounds_ties_toward_positive_infinity(
    evaluate,
):
    amounts = [1.005, 0.125, -0.125, 19.99, 1e30, -1e30, None]
    cents = evaluate(*[numbers.to_cents(F.lit(amount)) for amount in amounts])
    assert cents == (101, 13, -12, 1999, 2**31 - 1, -(2**31), None)


def test_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(7, 2), (-7, 2), (0, 0), (2**62 + 1, 1)], "sum long, n long"
    )
    means = [
        mean for (mean,) in df.select(numbers.truncated_mean("sum", "n")).collect()
    ]
    assert means == [3, -3, None, 2**62 + 1]


def test_floor_division_is_exact(evaluate):
    values = [-11, -10, -1, 0, 9, 2**62 + 5]
    assert evaluate(*[numbers.floor_divide(F.lit(v), 10) for v in values]) == tuple(
        value // 10 for value in values
    )


def test_first_utf16_unit_returns_high_surrogate_for_emoji(evaluate):
    titles = ["A", "Über", "📚 x", "", None]
    code_units = evaluate(*[text.first_utf16_unit(F.lit(title)) for title in titles])
    assert code_units == (65, 220, 0xD83D, None, None)


def test_words_are_distinct_and_lower_case(evaluate):
    assert evaluate(text.words(F.lit('"Été", été \\ 2nd'))) == (["été", "2nd"],)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(evaluate, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    new_york_dst_gap_ts = F.lit(datetime(2024, 3, 10, 2, 30, 29, 999_000, UTC))
    pre_epoch_ts = F.lit(datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC))
    assert evaluate(
        times.format_utc(
            times.window_start(new_york_dst_gap_ts, timedelta(seconds=30))
        ),
        times.format_utc(times.shift_timestamp(new_york_dst_gap_ts, times.DAY)),
        times.utc_date(new_york_dst_gap_ts),
        times.utc_hour(new_york_dst_gap_ts),
        times.format_utc(times.window_start(pre_epoch_ts, times.MINUTE)),
    ) == (
        "2024-03-10 02:30:00",
        "2024-03-11 02:30:29",
        date(2024, 3, 10),
        2,
        "1969-12-31 23:59:00",
    )
