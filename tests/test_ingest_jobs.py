import logging
from datetime import date
from pathlib import Path

import pytest

from gridspill.errors import RunStopped
from gridspill.functions.dates import DateRange
from gridspill.plans import backfill
from gridspill.plans.stored import read_hourly
from tests.builders import (
    HOUR,
    make_daily_row,
    feed,
    hour,
    local_hours,
    make_payload,
    make_report,
    utc,
    make_weather_body,
    write_feeds,
)
from tests.comparison import assert_rows_equal

FOUR_DAYS = DateRange(date(2026, 8, 3), date(2026, 8, 6))


@pytest.fixture(scope="module")
def august(spark, tmp_path_factory) -> str:
    """Write one region's feeds for August 1-8 (load missing on the 4th and 8th) and a year of weather data."""
    hours = local_hours(date(2026, 8, 1), days=8)
    load = [make_daily_row(start, load_mw=10) for start in hours]
    weather_hours = [utc("2025-08-08") + step * HOUR for step in range(366 * 24)]
    request_dates = {"start_date": date(2025, 8, 8), "end_date": date(2026, 8, 8)}
    return write_feeds(
        tmp_path_factory.mktemp("august"),
        curtailment_reports=[
            make_report(start, 1, reason)
            for start in hours
            for reason in ("Local", "System")
        ],
        fuel_mix=[
            make_daily_row(start + step * HOUR / 12, solar_mw=step)
            for start in hours
            for step in range(12)
        ],
        load_readings=[row for row in load if row["report_date"].day not in (4, 8)],
        weather_payloads=[
            make_payload(1, None, http_status=None, **request_dates),
            make_payload(2, make_weather_body(weather_hours[::-1]), **request_dates),
            make_payload(3, "{}", point_id=2, **request_dates),
            make_payload(
                4,
                make_weather_body(weather_hours[-49:]),
                endpoint="forecast",
                start_date=date(2026, 8, 7),
            ),
            make_payload(5, "", endpoint="forecast", start_date=date(2026, 8, 7)),
        ],
    )


def test_three_day_backfill_covers_four_dates_ending_yesterday(
    spark, august, warehouse
):
    first_hour, *_, last_hour = local_hours(FOUR_DAYS.start, days=4)
    summary = backfill.grid_backfill(
        spark, august, warehouse.root, today=date(2026, 8, 7), days=3
    )
    assert_rows_equal(
        summary,
        [
            ("curtailment", "A", 96, first_hour, last_hour, 192),
            ("generation_load", "A", 96, first_hour, last_hour, 720),
        ],
    )
    assert_rows_equal(
        warehouse.read(backfill.SKIPPED_DAYS),
        [("load_readings", "A", date(2026, 8, 4))],
    )


def test_weather_backfill_uses_successful_retry_and_skips_failed_point(
    spark, august, warehouse
):
    summary = backfill.weather_backfill(
        spark, august, warehouse.root, today=date(2026, 8, 8), days=5
    )
    stored_row = (1, "stored", 0, 144, utc("2026-08-02"), utc("2026-08-07T23:00"))
    assert_rows_equal(summary, [stored_row, (2, "failed", 1, 0, None, None)])
    assert_rows_equal(
        warehouse.read(backfill.FAILED_REQUESTS).select("point_id", "last_status"),
        [(2, "missing_field")],
    )


def test_appending_same_day_twice_creates_duplicates(spark, tmp_path, warehouse):
    data_dir = write_feeds(
        tmp_path,
        curtailment_reports=[make_report(hour(12), 1), make_report(hour(36), 2)],
    )
    monday, tuesday, sunday = (
        DateRange(date(2026, 1, day), date(2026, 1, day)) for day in (5, 6, 11)
    )
    for date_range in (sunday, monday, tuesday, tuesday):
        table = backfill.curtailment_append(spark, data_dir, warehouse.root, date_range)
    assert_rows_equal(table.select("total_curtailed_mwh"), [(1.0,), (2.0,), (2.0,)])


def test_interrupted_backfill_resumes_without_reprocessing_or_duplicating_months(
    spark, warehouse
):
    months = [date(2026, month, 1) for month in (1, 2, 3)]
    reports = feed(
        spark,
        "curtailment_reports",
        [make_report(utc(f"{month:%Y-%m}-15"), month.month) for month in months],
    )
    stop_signals = iter([False, True])
    with pytest.raises(RunStopped, match="February"):
        backfill.backfill_by_month(
            warehouse, reports, should_stop=lambda: next(stop_signals)
        )
    assert_rows_equal(
        warehouse.read(backfill.MONTHLY_CURTAILMENT).select("month"), [(months[0],)]
    )
    assert warehouse.superseded_folders(backfill.MONTHLY_CURTAILMENT) == []

    assert backfill.backfill_by_month(warehouse, reports) == months[1:]
    assert backfill.backfill_by_month(warehouse, reports) == []
    stored = warehouse.read(backfill.MONTHLY_CURTAILMENT).select(
        "month", "total_curtailed_mwh"
    )
    assert_rows_equal(stored, [(month, month.month) for month in months])


def test_completed_backfill_publishes_hourly_table_only_once(
    spark, tmp_path, warehouse
):
    same_hour_reports = [
        make_report(hour(12), 1),
        make_report(hour(12), 2, report_date=date(2026, 2, 1)),
    ]
    data_dir = write_feeds(tmp_path, curtailment_reports=same_hour_reports)
    snapshots = []
    for _ in range(2):
        backfill.curtailment_backfill_resume(spark, data_dir, warehouse.root)
        snapshots.append(read_hourly(warehouse, "curtailment"))
    assert_rows_equal(snapshots[1], [("A", hour(12), 3, 3, 0)])
    assert snapshots[0].inputFiles() == snapshots[1].inputFiles()
