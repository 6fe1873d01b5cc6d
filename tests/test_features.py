import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from gridspill.functions.dates import DateRange
from gridspill.operators.capacity import daily_capacity
from gridspill.operators.features import (
    FEATURES,
    TARGET,
    assert_complete,
    split_at,
    get_split_cutoff,
    with_lags,
)
from gridspill.operators.horizon import assert_complete_horizon, naive_forecast
from tests.builders import NAN, curtailment, feed, make_df, hour, make_plant
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows


def compute_lags_by_hour(spark, totals: dict) -> dict:
    lagged = with_lags(
        curtailment(spark, {hour(offset): mwh for offset, mwh in totals.items()})
    )
    return {
        timestamp: (lag, mean) for _, timestamp, *_, lag, mean in collect_rows(lagged)
    }


def test_lag_uses_time_offset_not_row_offset(spark):
    lags = compute_lags_by_hour(
        spark, {offset: offset + 100 for offset in range(31) if offset != 3}
    )
    assert [lags[hour(offset)][0] for offset in (23, 24, 27, 28)] == [
        None,
        100,
        None,
        104,
    ]


def test_rolling_mean_requires_full_week_and_skips_missing_hours(spark):
    lags = compute_lags_by_hour(
        spark, {offset: offset for offset in [*range(169), 335, 600]}
    )
    assert [lags[hour(offset)][1] for offset in (167, 168, 335, 600)] == [
        None,
        83.5,
        167.5,
        None,
    ]


def test_lags_do_not_leak_current_or_future_values(spark):
    totals = {offset: offset % 7 / 10 for offset in range(220)}
    before = compute_lags_by_hour(spark, totals)
    after = compute_lags_by_hour(spark, totals | dict.fromkeys(range(200, 220), 1e9))
    assert all(before[hour(offset)] == after[hour(offset)] for offset in range(201))


@pytest.mark.parametrize("outlier", [1e15, 1e18, float("inf")])
def test_outlier_outside_window_does_not_affect_rolling_mean(spark, outlier):
    constant_totals = dict.fromkeys(range(400), 1.1)
    baseline = compute_lags_by_hour(spark, constant_totals)
    with_outlier = compute_lags_by_hour(spark, constant_totals | {5: outlier})
    assert with_outlier[hour(173)][1] > 1e12
    assert all(
        with_outlier[hour(offset)] == baseline[hour(offset)]
        for offset in range(174, 400)
    )


def test_split_includes_cutoff_row_in_training_set(spark):
    df = curtailment(spark, {hour(0): 0, hour(1): 1, hour(2): 2, hour(11): 11})
    train_df, test_df = split_at(
        df.select("timestamp"), get_split_cutoff(df, test_hours=10)
    )
    assert_rows_equal(train_df, [(hour(0),), (hour(1),)])
    assert_rows_equal(test_df, [(hour(2),), (hour(11),)])


@pytest.mark.parametrize("missing", [None, NAN])
def test_missing_feature_fails_completeness_check(spark, missing):
    features = dict.fromkeys([*FEATURES, TARGET], lit(1.0)) | {
        "temp_c": lit(missing).cast("double")
    }
    with pytest.raises(PySparkException, match="feature is missing in region A"):
        assert_complete(
            curtailment(spark, {hour(0): 0}).withColumns(features)
        ).collect()


def test_capacity_is_exactly_zero_after_all_plants_retire(spark):
    days = [date(2026, 1, day) for day in (1, 2, 3)]
    plants = [
        make_plant(1, 0.1, retirement_date=days[1]),
        make_plant(2, 0.2, operating_date=days[0], retirement_date=days[2]),
    ]
    capacity = daily_capacity(
        feed(spark, "plants", plants), DateRange(days[0], days[2])
    )
    assert sorted(collect_rows(capacity.select("day", "capacity_mw"))) == list(
        zip(days, (0.3, 0.2, 0.0), strict=True)
    )


def test_naive_forecast_uses_latest_value_per_hour_and_falls_back_to_mean(spark):
    history = curtailment(
        spark, {hour(0): 1, hour(24): 2, hour(1): 6, hour(25.5): 7, hour(48): 99}
    )
    forecast = sorted(
        collect_rows(
            naive_forecast(history, hour(48)).select("timestamp", "baseline_mwh")
        )
    )
    assert [mwh for _, mwh in forecast] == [2, 6, *[4] * 22] * 2


def test_incomplete_forecast_horizon_is_rejected(spark):
    incomplete_df = curtailment(
        spark, {hour(offset): 1 for offset in range(47)}
    ).withColumn("forecast_mwh", lit(1.0))
    with pytest.raises(PySparkException, match="48 hours"):
        assert_complete_horizon(incomplete_df).collect()


def test_rolling_mean_uses_running_sums_and_handles_gaps_and_duplicates(spark):
    offsets = [*range(0, 400, 3), *range(100, 300, 7), 168.5, *range(700, 900)]
    totals = [
        (offset, None if index % 11 == 0 else index % 13)
        for index, offset in enumerate(offsets)
    ]
    rows = [("A", hour(offset), mwh) for offset, mwh in totals]
    lagged = with_lags(
        make_df(
            spark,
            "region string, timestamp timestamp, total_curtailed_mwh double",
            rows,
        )
    )

    def compute_expected_mean(now: float) -> float | None:
        window_values = [
            mwh
            for offset, mwh in totals
            if now - 168 <= offset < now and mwh is not None
        ]
        return (
            sum(window_values) / len(window_values)
            if window_values and now >= 168
            else None
        )

    assert_rows_equal(
        lagged.select("timestamp", "curtailed_roll_7d"),
        [(hour(now), compute_expected_mean(now)) for now in offsets],
    )
    assert all(
        lower == upper
        for lower, upper in re.findall(
            r"RangeFrame, (-?\d+), (-?\d+)", get_physical_plan(lagged)
        )
    )
