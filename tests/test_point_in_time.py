"""Compare the single-pass, multi-origin frame with the single-origin operators on synthetic out-of-order feeds."""

import random
from datetime import date

from pyspark.sql.functions import col, lit

from gridspill.functions.clock import utc_midnight
from gridspill.functions.dates import DateRange
from gridspill.plans.forecast import point_in_time_frame
from gridspill.plans.grid_data import GridData
from gridspill.session import materialize
from gridspill.sources.schemas import WEATHER_MEASURES
from tests.builders import (
    NAN,
    make_daily_row,
    hour,
    make_plant,
    make_report,
    write_feeds,
)
from tests.comparison import assert_rows_equal, get_shuffle_keys


def test_frame_matches_as_of_snapshot_for_each_origin(spark, tmp_path):
    rng = random.Random(9)

    def make_random_rows(*measures: str) -> list[dict]:
        row_counts = {"A": 900, "B": 90, "C": 30, "D": 9, "E": 5, "F": 3}
        region_offsets = [
            (region, rng.randrange(400))
            for region, count in row_counts.items()
            for _ in range(count)
        ]
        return [
            make_daily_row(
                rng.choice([*[hour(offset)] * 8, hour(offset + 0.5), None]),
                region=region,
                landed_at=hour(12 * (offset // 12 + rng.choice([-3, 1, 2, 3, 9, 20]))),
                **{
                    name: rng.choice([None, NAN, *[rng.uniform(-1, 50)] * 4])
                    for name in measures
                },
            )
            for region, offset in region_offsets
        ]

    data_dir = write_feeds(
        tmp_path,
        curtailment_reports=make_random_rows("curtailment_mwh"),
        fuel_mix=make_random_rows("solar_mw", "wind_mw"),
        load_readings=make_random_rows("load_mw"),
        load_forecasts=[
            (row["region"], row["landed_at"], row["interval_start"], row["mw"])
            for row in make_random_rows("mw")
        ],
        plants=[make_plant(1, 5), make_plant(2, 7, operating_date=date(2026, 1, 15))],
    )
    df = materialize(
        point_in_time_frame(
            spark, data_dir, DateRange(date(2026, 1, 8), date(2026, 1, 31))
        )
    )
    assert df.select("origin").distinct().count() == 24
    for day in (8, 14, 15, 21, 31):
        origin = utc_midnight(date(2026, 1, day))
        origin_df = df.filter(col("origin") == lit(origin)).drop(
            "origin", *WEATHER_MEASURES
        )
        assert_rows_equal(
            origin_df,
            GridData(spark, data_dir, as_of=origin)
            .outlook(origin.date())
            .select(origin_df.columns),
        )


def test_uses_latest_forecast_issue_as_of_origin(spark, tmp_path):
    def make_issue(
        issue_id: int, feed: str, published_offset: float, measure: str, values: list
    ) -> tuple:
        return (
            issue_id,
            feed,
            "A",
            hour(published_offset),
            hour(48),
            [{measure: value} for value in values],
        )

    issues = [
        *[make_issue(9, "weather", 40, "temp_c", [1, 1, 1, 1])] * 2,
        make_issue(2, "weather", 48, "temp_c", [2, 2, 2]),
        make_issue(3, "weather", 48, "temp_c", [3, NAN]),
        make_issue(4, "weather", 48.001, "temp_c", [4] * 9),
        make_issue(5, "Weather", 48, "temp_c", [5] * 9),
        make_issue(6, "load", 40, "load_forecast_mw", [10, 10, 10]),
        make_issue(7, "load", 41, "load_forecast_mw", [NAN, 20, 20]),
        (8, "weather", "A", hour(48), hour(48), None),
    ]
    data_dir = write_feeds(
        tmp_path,
        curtailment_reports=[make_report(hour(0), 1)],
        forecast_history=issues,
        load_forecasts=[("A", hour(41), hour(50), 30)],
    )
    df = point_in_time_frame(
        spark, data_dir, DateRange(hour(48).date(), hour(48).date())
    )
    expected = [(3, 10), (None, 20), (2, 30), (1, None), *[(None, None)] * 44]
    assert_rows_equal(
        df.select("timestamp", "temp_c", "demand_mwh"),
        [(hour(48 + n), *x) for n, x in enumerate(expected)],
    )


def test_aggregated_hours_and_forecasts_are_not_shuffled_by_hour(
    spark, tmp_path, written_plans
):
    point_in_time_frame(spark, write_feeds(tmp_path))
    plan = written_plans[-1]
    shuffle_keys = get_shuffle_keys(plan)
    assert set(shuffle_keys) == {("region",), ("region", "day"), ("region", "week")}
    assert len(shuffle_keys) <= 9
    assert "Broadcast" not in plan


def test_forecast_issue_covers_origins_across_weeks_and_malformed_rows_have_no_effect(
    spark, tmp_path
):
    entries = [{"temp_c": offset, "load_forecast_mw": -offset} for offset in range(240)]
    entries[80] = None
    issues = [
        *[(1, "weather", "A", hour(24), hour(48), entries)] * 2,
        (2, "load", "A", hour(24), hour(48), entries),
        (3, "weather", "A", hour(30), hour(48), []),
        (4, "weather", "A", hour(30), hour(48.5), entries),
        (5, "weather", "A", None, hour(0), entries),
        (6, "weather", "A", hour(30), None, entries),
        (7, "weather", None, hour(24), hour(48), entries),
    ]
    readings = [
        make_daily_row(hour(0), region=region, solar_mw=7) for region in ("A", None)
    ]
    data_dir = write_feeds(
        tmp_path,
        curtailment_reports=[
            make_report(hour(0), 1, region=region) for region in ("A", None)
        ],
        fuel_mix=readings,
        load_readings=readings,
        forecast_history=issues,
    )
    df = point_in_time_frame(
        spark, data_dir, DateRange(hour(24).date(), hour(288).date())
    )

    expected = []
    for origin in range(24, 289, 24):
        for offset in range(origin, origin + 48):
            entry = (48 <= offset < 288 and entries[offset - 48]) or {}
            values = (
                entry.get("temp_c"),
                entry.get("load_forecast_mw"),
                None if offset % 24 else 7,
            )
            expected += [
                ("A", hour(origin), hour(offset), *values),
                (None, hour(origin), hour(offset), *[None] * 3),
            ]
    assert_rows_equal(
        df.select("region", "origin", "timestamp", "temp_c", "demand_mwh", "solar_mwh"),
        expected,
    )
