"""Check reports against hand-computed results on small synthetic inputs, including ties and boundary cases."""

import math
import random
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, month

from gridspill.operators.timeseries import fill_missing_hours
from gridspill.plans import analysis, planning, quality
from gridspill.plans.grid_data import GridData
from gridspill.sources.schemas import WEATHER_MEASURES
from tests.builders import (
    HOUR,
    curtailment,
    make_daily_row,
    make_df,
    hour,
    local_hours,
    make_payload,
    make_report,
    utc,
    make_weather_body,
    write_feeds,
)
from tests.comparison import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    get_shuffle_keys,
)

GENERATION_LOAD_SCHEMA = "region string, timestamp timestamp, solar_mwh double, wind_mwh double, demand_mwh double"
WEATHER_SCHEMA = "point_id bigint, timestamp timestamp, " + ", ".join(
    f"{name} double" for name in WEATHER_MEASURES
)

FRIDAY = date(2026, 1, 9)
SATURDAY = date(2026, 1, 10)


def test_continuity_reports_first_violation_per_timestamp_and_ignores_dst_transitions(
    spark, warehouse
):
    dst_day_totals = dict.fromkeys(local_hours(date(2025, 11, 2)), 1)
    irregular_df = curtailment(
        spark, {hour(-0.5): 1, hour(1): 1, hour(2.5): 1, hour(4): 1, hour(5.5): 1}
    )
    duplicates_df = curtailment(spark, {hour(1): 1, hour(2.5): 1})
    warehouse.replace(
        "curtailment",
        irregular_df.union(duplicates_df).union(
            curtailment(spark, dst_day_totals, "B")
        ),
    )
    readings = [
        ("A", hour(0), None, None, 1),
        *(("A", hour(offset), None, None, None) for offset in (1, 2, 2)),
    ]
    warehouse.replace(
        "generation_load", make_df(spark, GENERATION_LOAD_SCHEMA, readings)
    )
    warehouse.replace(
        "weather",
        make_df(
            spark,
            WEATHER_SCHEMA,
            [(7, hour(offset), 1, 1, 1, 1) for offset in (0, 400)],
        ),
    )

    expected = [
        *(("curtailment", "A", hour(offset), "missing", 0) for offset in (0, 2, 3, 5)),
        *(
            ("curtailment", "A", hour(offset), "off_hour", row_count)
            for offset, row_count in ((-0.5, 1), (2.5, 2), (5.5, 1))
        ),
        ("curtailment", "A", hour(1), "repeated", 2),
        ("generation_load", "A", hour(1), "empty", 1),
        ("generation_load", "A", hour(2), "repeated", 2),
        *(("weather", "7", hour(offset), "missing", 0) for offset in range(1, 400)),
    ]
    assert_rows_equal(quality.stored_hour_continuity(spark, warehouse.root), expected)


def test_continuity_treats_null_key_as_series_and_skips_null_timestamps(
    spark, warehouse
):
    null_region_df = curtailment(spark, {None: 1, hour(0): 1, hour(2): 1}, None)
    warehouse.replace(
        "curtailment",
        null_region_df.union(curtailment(spark, {None: 1, hour(0): 1}, None)),
    )
    readings = [
        ("A", None, None, None, None),
        *(("A", hour(0), value, None, None) for value in (None, 1, None)),
    ]
    warehouse.replace(
        "generation_load",
        make_df(
            spark, GENERATION_LOAD_SCHEMA, [*readings, ("", hour(0), None, None, None)]
        ),
    )
    warehouse.replace("weather", make_df(spark, WEATHER_SCHEMA, []))

    expected = [
        ("curtailment", None, hour(0), "repeated", 2),
        ("curtailment", None, hour(1), "missing", 0),
        ("generation_load", "A", hour(0), "repeated", 3),
        ("generation_load", "", hour(0), "empty", 1),
    ]
    assert_rows_equal(quality.stored_hour_continuity(spark, warehouse.root), expected)


def test_continuity_shuffles_each_table_once_and_scales_partitions_with_hour_count(
    spark, warehouse, monkeypatch
):
    warehouse.replace(
        "curtailment", curtailment(spark, {hour(offset): 1 for offset in range(22)})
    )
    warehouse.replace("generation_load", make_df(spark, GENERATION_LOAD_SCHEMA, []))
    warehouse.replace("weather", make_df(spark, WEATHER_SCHEMA, []))
    assert (
        get_shuffle_keys(
            get_physical_plan(quality.stored_hour_continuity(spark, warehouse.root))
        )
        == [("series",)] * 3
    )

    monkeypatch.setattr(quality, "_HOURS_PER_TASK", 2)
    assert (
        get_physical_plan(quality.stored_hour_continuity(spark, warehouse.root)).count(
            ", 11), REPARTITION"
        )
        == 3
    )


def test_fill_missing_hours_fills_century_gap_without_duplicates(spark):
    outlier_timestamp = utc("1926-01-05")
    filled = fill_missing_hours(curtailment(spark, {outlier_timestamp: 1, hour(0): 2}))
    hour_count = (hour(0) - outlier_timestamp) // HOUR + 1
    assert_rows_equal(
        filled.agg(count("*"), count_distinct("timestamp"), F.sum("oversupply_mwh")),
        [(hour_count, hour_count, 3)],
    )


def test_fully_attributed_month_has_exactly_zero_unattributed_energy(spark, tmp_path):
    rng = random.Random(1)
    reports = [
        make_report(hour(n // 8), rng.uniform(0, 1e6), rng.choice(["Local", "System"]))
        for n in range(2000)
    ]
    reports += [
        make_report(hour(900), 5, " Local"),
        make_report(hour(900), 15, "LOCAL"),
        make_report(hour(1500), 2, None),
    ]
    monthly_df = quality.split_check(
        spark, write_feeds(tmp_path, curtailment_reports=reports)
    )
    actual = sorted(
        collect_rows(
            monthly_df.select(
                month("month"), "unattributed_mwh", "unattributed_share", "populated"
            )
        )
    )
    assert actual == [(1, 0, 0, True), (2, 5, 0.25, True), (3, 2, 1, False)]


def test_heatmap_pushes_down_date_filter_and_includes_all_regions(spark, tmp_path):
    first, *_, last = local_hours(FRIDAY)
    reports = [
        make_report(first - HOUR, 1),
        make_report(first, 2),
        make_report(last + HOUR / 2, 4),
        make_report(last + HOUR, 8),
    ]
    data_dir = write_feeds(
        tmp_path,
        curtailment_reports=[*reports, make_report(hour(-999), 9, region="closed")],
    )
    heatmap = analysis.history_heatmap(spark, data_dir, today=SATURDAY, days=1)
    assert "GreaterThanOrEqual(interval_start,2026-01-0" in get_physical_plan(heatmap)
    assert "LessThan(interval_start,2026-01-1" in get_physical_plan(heatmap)
    totals = {("A", 0): 2, ("A", 23): 4}
    assert_rows_equal(
        heatmap,
        [
            (region, FRIDAY, n, totals.get((region, n), 0))
            for region in ("A", "closed")
            for n in range(24)
        ],
    )


def test_correlations_are_null_for_constant_columns(spark, tmp_path):
    hourly_values = {
        hour(offset): offset % 17 for offset in range(4000) if offset % 311
    }
    data = GridData(
        spark, write_feeds(tmp_path, grid_regions=[("A", "G", 1)])
    ).with_tables(
        curtailment(spark, dict.fromkeys(hourly_values, 12_345.7)),
        make_df(
            spark,
            GENERATION_LOAD_SCHEMA,
            [
                ("A", timestamp, value, value, value)
                for timestamp, value in hourly_values.items()
            ],
        ),
        make_df(
            spark,
            WEATHER_SCHEMA,
            [
                (1, timestamp, value, value, value, -value)
                for timestamp, value in hourly_values.items()
            ],
        ),
    )
    constant_columns = {
        "capacity_mwh",
        "curtailed_lag_24h",
        "curtailed_roll_7d",
        "target_curtailed_mwh",
    }
    pairs = analysis.feature_correlations(spark, data).collect()
    assert len(pairs) == 55
    assert all(
        (pair.correlation is None)
        == bool({pair.column_a, pair.column_b} & constant_columns)
        for pair in pairs
    )


def test_ramp_spans_earliest_midday_minimum_to_earliest_evening_peak(spark, tmp_path):
    friday = local_hours(FRIDAY)
    saturday = local_hours(SATURDAY)
    net_load = {
        friday[9]: -50,
        friday[10]: 5,
        friday[15]: 5,
        friday[16]: 20,
        friday[22]: 65,
        friday[23]: 99,
    }
    net_load[saturday[12]] = 1
    data_dir = write_feeds(
        tmp_path,
        fuel_mix=[
            *(make_daily_row(start, solar_mw=7, wind_mw=3) for start in net_load),
            make_daily_row(friday[12], solar_mw=900),
        ],
        load_readings=[
            make_daily_row(start, load_mw=mwh + 10)
            for start, mwh in (net_load | {friday[12]: 0}).items()
        ],
    )
    assert_rows_equal(
        analysis.evening_ramp(spark, data_dir),
        [("A", FRIDAY, friday[10], 5, friday[22], 65, 60, 5)],
    )


def test_demand_shift_selects_top_three_hours_by_oversupply(spark, tmp_path):
    thursday, friday, saturday = (local_hours(date(2026, 1, day)) for day in (8, 9, 10))
    oversupply = {
        thursday[11]: 0,
        friday[11]: 8,
        friday[9]: 4,
        friday[13]: 4.0000001,
        friday[23]: 5,
        saturday[0]: 1,
    }
    reports = [
        *(make_report(start, mwh, "System") for start, mwh in oversupply.items()),
        make_report(saturday[12], 99, "Local"),
    ]
    top_hours = planning.demand_shift_hours(
        spark, write_feeds(tmp_path, curtailment_reports=reports)
    )
    weekday_rows = [
        ("A", False, 1, 23, 1, 5, 1),
        ("A", False, 2, 9, 1, 4, 1),
        ("A", False, 3, 11, 2, 4, 0.5),
    ]
    assert_rows_equal(top_hours, [*weekday_rows, ("A", True, 1, 0, 1, 1, 1)])


def test_zones_are_compared_within_same_grid_on_overlapping_hours(spark, tmp_path):
    reports = [
        make_report(hour(0), 0),
        make_report(hour(1), 1),
        make_report(hour(1), 1, "System"),
        make_report(hour(2), 4),
    ]
    reports += [
        make_report(hour(n), mwh, "System", region="B")
        for n, mwh in ((0, 1), (1, 3), (2, 2), (3, 9))
    ]
    reports += [
        make_report(hour(3), 1, region=region)
        for region in ("C", "elsewhere", "unlisted")
    ]
    regions = [("A", "G", 1), ("B", "G", 1), ("C", "G", 1), ("elsewhere", "H", 1)]
    data_dir = write_feeds(tmp_path, curtailment_reports=reports, grid_regions=regions)
    pairs = planning.zone_cause_divergence(spark, data_dir)
    assert_rows_equal(
        pairs, [("G", "A", "B", 3, 2, 1, 0.5), ("G", "B", "C", 1, 1, 1, None)]
    )


def test_weather_skill_compares_latest_forecast_with_observations(spark, tmp_path):
    timestamps = [hour(offset) for offset in (-1, 0, 23, 24, 25, 48)]
    payloads = [
        make_payload(1, make_weather_body(timestamps, 10)),
        make_payload(2, make_weather_body(timestamps, 99), endpoint="forecast"),
        *[
            make_payload(
                3,
                make_weather_body(
                    timestamps, None, temperature_2m=[0, 13, 6, 12, None, 0]
                ),
                endpoint="forecast",
            )
        ]
        * 2,
    ]
    data_dir = write_feeds(
        tmp_path, weather_payloads=payloads, weather_points=[(1, "A", 0.0, 0.0)]
    )
    expected = [
        ("A", "temp_c", 1, 2, 3.5, math.sqrt(12.5)),
        ("A", "temp_c", 2, 1, 2, 2),
    ]
    assert_rows_equal(quality.weather_forecast_skill(spark, data_dir), expected)
