from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspill.operators.curtailment import hourly_curtailment
from gridspill.operators.generation import hourly_generation_load
from gridspill.operators.timeseries import as_of_join, fill_missing_hours, hourly_means
from tests.builders import (
    NAN,
    make_daily_row,
    feed,
    make_df,
    hour,
    local_hours,
    make_report,
)
from tests.comparison import assert_rows_equal, collect_rows


def test_curtailment_is_split_by_case_insensitive_reason(spark):
    amounts = [
        (10, "Local"),
        (5, "LOCAL"),
        (20, "System"),
        (7, " Local"),
        (1, None),
        (None, "Local"),
        (NAN, "System"),
    ]
    reports = [make_report(hour(0), mwh, reason) for mwh, reason in amounts] + [
        make_report(hour(1), None),
        make_report(None, 9),
    ]
    result = hourly_curtailment(feed(spark, "curtailment_reports", reports))
    assert_rows_equal(result, [("A", hour(0), 43, 15, 20), ("A", hour(1), 0, 0, 0)])


@pytest.mark.parametrize(
    ("day", "hours"), [(date(2025, 11, 2), 25), (date(2026, 3, 8), 23)]
)
def test_dst_transition_day_preserves_all_hours(spark, day, hours):
    reports = feed(
        spark,
        "curtailment_reports",
        [make_report(start, 1) for start in local_hours(day)],
    )
    assert hourly_curtailment(reports).count() == hours


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(-40, 400)), min_size=1, max_size=40
    ),
    st.integers(1, 4),
)
def test_total_energy_is_preserved_regardless_of_partitioning(
    spark, amounts, num_partitions
):
    reports = feed(
        spark,
        "curtailment_reports",
        [make_report(hour(offset), mwh) for offset, mwh in amounts],
    )
    hourly_rows = collect_rows(hourly_curtailment(reports.repartition(num_partitions)))
    assert sum(total for _, _, total, _, _ in hourly_rows) == sum(
        mwh for _, mwh in amounts
    )
    assert len(hourly_rows) == len({offset for offset, _ in amounts})


def test_resampling_single_series_fills_missing_hours_with_null(spark):
    readings = [
        (hour(0), 10),
        (hour(0.9), 20),
        (hour(0.95), NAN),
        (hour(2), -4),
        (None, 1),
    ]
    means = hourly_means(
        make_df(spark, "interval_start timestamp, mw double", readings),
        {"mw": "mwh"},
        keys=(),
    )
    assert_rows_equal(
        fill_missing_hours(means, keys=()),
        [(hour(0), 3, 15), (hour(1), None, None), (hour(2), 1, -4)],
    )


def test_generation_load_covers_only_overlapping_time_range(spark):
    fuel = [
        make_daily_row(hour(0), solar_mw=1),
        make_daily_row(hour(3), solar_mw=-2, wind_mw=5),
        make_daily_row(hour(4.5)),
    ]
    load = [
        make_daily_row(hour(2), load_mw=100),
        make_daily_row(hour(2), load_mw=200),
        make_daily_row(hour(9), load_mw=1),
    ]
    fuel += [
        make_daily_row(hour(0), region="no load"),
        make_daily_row(hour(0), region="apart"),
    ]
    load += [make_daily_row(hour(1), region="apart")]
    result = hourly_generation_load(
        feed(spark, "fuel_mix", fuel), feed(spark, "load_readings", load)
    )
    expected = [
        ("A", hour(2), None, None, 150),
        ("A", hour(3), -2, 5, None),
        ("A", hour(4), None, None, None),
    ]
    assert_rows_equal(result, expected)


def test_as_of_join_uses_latest_value_even_if_null(spark):
    left_df = make_df(
        spark, "key string, day int", [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 9)]
    )
    right_df = make_df(
        spark,
        "key string, day int, value int",
        [("a", 1, 10), ("a", 3, None), ("c", 0, 5)],
    )
    expected = [
        ("a", 0, None),
        ("a", 1, 10),
        ("a", 2, 10),
        ("a", 3, None),
        ("b", 9, None),
    ]
    assert_rows_equal(as_of_join(left_df, right_df, ["key"], "day"), expected)
