from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tillworks.functions import dates, numbers, text


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression("value")).collect()]


def assert_evaluates_to(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    padded = {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE}
    assert_evaluates_to(
        spark, text.stripped, padded | {"\u200ba": "\u200ba", " \t": "", None: None}
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "6": 6.0,
        "6.0": 6.0,
        ".85": 0.85,
        "6.": 6.0,
        "1e2": 100.0,
        "-1.5E-1": -0.15,
        " +2\t": 2.0,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            ".",
            "NaN",
            "inf",
            "1e999",
            "-1e999",
            "1,200",
            "1d",
            "1f",
            "0x1p3",
            "1e",
            "٣",
        ]
    )
    assert_evaluates_to(spark, text.parse_number, valid | invalid)


def test_parse_timestamp_accepts_only_valid_timestamps(spark):
    valid = {
        "2011-03-13 02:30": datetime(2011, 3, 13, 2, 30),
        " 2012-02-29 23:59:59 ": datetime(2012, 2, 29, 23, 59, 59),
    }
    invalid = [
        "2011",
        "2011-01-01",
        "2011-02-29 10:00",
        "2011-01-01 24:00",
        "2011-01-01 10:00:60",
        "0000-01-01 00:00",
    ]
    assert_evaluates_to(
        spark,
        text.parse_timestamp,
        valid
        | dict.fromkeys([*invalid, "2011-01-01 10:00:00Z", "2011-01-01 10:00:00.5"]),
    )


def test_padded_and_unpadded_values_parse_identically(spark):
    numerals = ["1.2.3", "..", "1..", ".5.", "007", "9" * 400, "." + "0" * 400 + "1"]
    timestamps = [
        "2011-02-29 10:00:00",
        "2011-01-01 24:00:00",
        "2011-13-01 00:00:00",
        "2011-03-13 02:30:00",
    ]
    for parse, values in [
        (text.parse_number, numerals),
        (text.parse_timestamp, timestamps),
    ]:
        assert evaluate(spark, parse, values) == evaluate(
            spark, parse, [f"\xa0{value}" for value in values]
        )


def test_rounding_scales_and_rounds_half_to_even(spark):
    values = [i / 1000 for i in range(3000)]
    assert (
        evaluate(spark, numbers.rounded, values, "double")
        == np.round(values, 2).tolist()
    )
    assert_evaluates_to(
        spark, numbers.rounded, {0.545: 0.55, 0.575: 0.57, 1.015: 1.01}, "double"
    )


def test_money_sums_do_not_depend_on_partitioning(spark):
    totals = {
        spark.range(0, 30_001, 1, num_partitions)
        .agg(numbers.sum_money(lit(0.1)))
        .first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {3000.1}


def test_means_are_rounded_from_their_exact_value(spark):
    pairs = [
        (total, count)
        for total in [*range(60), 10**14 + 1, 10**14 + 15]
        for count in (1, 2, 3, 4, 20)
    ]
    total, count = col("total"), col("count")
    means = spark.createDataFrame(pairs, "total long, count long").select(
        numbers.rounded_mean(total, count, 1),
        numbers.rounded_mean_money(total, count, 1),
        numbers.rounded_mean_money(total, count),
    )
    exact = [Fraction(*pair) for pair in pairs]
    expected = [
        (
            float(round(mean, 1)),
            float(round(mean / 100, 1)),
            float(round(mean / 100, 2)),
        )
        for mean in exact
    ]
    assert [tuple(row) for row in means.collect()] == expected


def test_clipping_at_zero_preserves_nulls(spark):
    assert_evaluates_to(
        spark, numbers.not_negative, {-1.0: 0.0, 2.0: 2.0, None: None}, "double"
    )


def test_elapsed_days_rounds_down_and_ignores_daylight_saving(spark):
    snapshot = datetime(2011, 3, 14)
    microsecond = timedelta(microseconds=1)
    day_before = snapshot - timedelta(days=1)
    expected = {
        snapshot: 0,
        snapshot + microsecond: -1,
        snapshot - microsecond: 0,
        day_before: 1,
        day_before + microsecond: 0,
    }
    assert_evaluates_to(
        spark,
        lambda value: dates.elapsed_days(value, dates.timestamp_ntz_literal(snapshot)),
        expected,
        "timestamp_ntz",
    )


def test_period_truncation_uses_wall_clock_time(spark):
    assert_evaluates_to(
        spark,
        dates.hour_of,
        {datetime(2011, 3, 13, 2, 59): datetime(2011, 3, 13, 2)},
        "timestamp_ntz",
    )
    assert_evaluates_to(
        spark,
        dates.week_of,
        {datetime(2011, 1, 2, 23, 59): date(2010, 12, 27)},
        "timestamp_ntz",
    )
    assert_evaluates_to(
        spark,
        dates.month_label,
        {datetime(2010, 12, 31, 23, 59): "2010-12"},
        "timestamp_ntz",
    )
