from datetime import date

import pytest
from pyspark.sql.functions import col, size

from gridspill.functions import clock
from gridspill.functions.calendar import calendar_columns
from gridspill.functions.causes import dominant_cause, transmission_share
from gridspill.functions.dates import DateRange
from gridspill.functions.measures import correlation, parse_decimal
from tests.builders import make_df, utc
from tests.comparison import assert_rows_equal, collect_rows


def assert_parses(spark, parser, expected: dict):
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(df.withColumn("value", parser(col("text"))))) == expected


def test_parse_iso_time_applies_offset_or_defaults_to_utc(spark):
    valid = [
        "2026-03-08T10:00",
        "2026-03-08T10:00:00Z",
        "2026-03-08T03:00-07:00",
        "2026-03-08T15:30:00+05:30",
    ]
    invalid = [
        "2026-02-29T10:00",
        "2026-03-08T24:00",
        "2026-03-08T10:00:60",
        "2026-03-08 10:00",
        "2026-03-08T10:00\n",
    ]
    invalid += [
        "2026-03-08T10:00+25:00",
        "2026-03-08T10:00z",
        "2026-03-08T10:00:00.5",
        "0000-01-01T00:00",
        "",
        None,
    ]
    assert_parses(
        spark,
        clock.parse_iso_time,
        dict.fromkeys(valid, utc("2026-03-08T10:00")) | dict.fromkeys(invalid),
    )


def test_parse_offset_time_requires_seconds_and_offset(spark):
    expected = {
        "2025-11-02 01:00:00-07:00": utc("2025-11-02T08:00"),
        "2025-11-02 01:00:00-08:00": utc("2025-11-02T09:00"),
        "2025-11-02 01:00:00-00:30": utc("2025-11-02T01:30"),
    }
    invalid = [
        "2025-11-02 01:00:00",
        "2025-11-02 01:00-08:00",
        "2025-11-31 01:00:00-08:00",
        "2025-11-02 01:00:00Z",
    ]
    assert_parses(spark, clock.parse_offset_time, expected | dict.fromkeys(invalid))


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid = ["1e3", "+1", ".5", "5.", " 1", "1\r", "NaN", "1d", "１", ""]
    assert_parses(
        spark, parse_decimal, {"007": 7.0, "-0.25": -0.25} | dict.fromkeys(invalid)
    )


def test_add_hours_uses_elapsed_time_across_dst_transition(spark):
    df = make_df(spark, "at timestamp", [(utc("2026-03-07T20:45"),)])
    shifted = clock.add_hours("at", 24)
    result = df.select(
        clock.floor_to_hour(shifted),
        clock.local_hour("at"),
        clock.format_local(shifted, "HH:mm z"),
    )
    assert_rows_equal(result, [(utc("2026-03-08T20:00"), 12, "13:45 PDT")])


def test_calendar_columns_match_for_both_occurrences_of_repeated_dst_hour(spark):
    df = make_df(
        spark,
        "timestamp timestamp",
        [(utc("2025-11-02T08:00"),), (utc("2025-11-02T09:00"),)],
    )
    sunday_1am_features = (1, 6, True, 11, 0.258819045, 0.965925826, -0.5, 0.866025404)
    assert (
        collect_rows(df.select(*calendar_columns().values()))
        == [sunday_1am_features] * 2
    )


def test_date_range_is_inclusive_and_empty_when_reversed(spark):
    start, end = date(2026, 8, 3), date(2026, 8, 6)
    sizes = spark.range(1).select(
        size(DateRange(start, end).dates()), size(DateRange(end, start).dates())
    )
    assert_rows_equal(sizes, [(4, 0)])
    assert DateRange.trailing(date(2026, 8, 7), days=3) == DateRange(start, end)
    assert DateRange.between(start, "2026-08-06 23:00-07:00") == DateRange(start, end)
    with pytest.raises(ValueError, match="open range"):
        DateRange(start).dates()


def test_transmission_is_dominant_only_when_share_exceeds_half(spark):
    hourly_df = make_df(
        spark,
        "transmission_mwh double, total_curtailed_mwh double",
        [(6, 10), (5, 10), (0, 0)],
    )
    causes = collect_rows(hourly_df.select(dominant_cause(transmission_share())))
    assert causes == [("transmission",), ("oversupply",), ("oversupply",)]


def test_correlation_is_null_for_constant_column_or_single_row(spark):
    rows = [
        ("flat", 0.1, 1),
        ("flat", 0.1, 2),
        ("flat", 0.1, 4),
        ("one", 1, 1),
        ("line", 1, 3),
        ("line", 2, 1),
    ]
    result = (
        make_df(spark, "name string, x double, y double", rows)
        .groupBy("name")
        .agg(correlation("x", "y"))
    )
    assert_rows_equal(result, [("flat", None), ("one", None), ("line", -1.0)])
