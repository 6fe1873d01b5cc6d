"""Tests for the European market, using synthetic feeds around the spring DST transition."""

import math
from pathlib import Path

import pytest

from gridspill.errors import NoDataError
from gridspill.plans.second_market import (
    REDISPATCH_QUARANTINE,
    foreign_feed_ingest,
    foreign_market_refresh,
    market_warehouse,
)
from gridspill.sources.european import as_fuel_mix, as_load_readings
from tests.builders import NAN, feed, hour, make_payload, utc, write_feeds
from tests.comparison import assert_rows_equal, get_physical_plan

FORECAST_ORIGIN = utc("2026-03-29")


def make_reading(
    start, production_type: str | None, mw: float | None, **overrides
) -> dict:
    defaults = {
        "region": "DE",
        "feed": "generation" if production_type else "load",
        "landed_at": hour(50),
        "resolution_minutes": 60,
    }
    return (
        defaults
        | {"interval_start": start, "production_type": production_type, "power_mw": mw}
        | overrides
    )


def measure(notice_id: int, start, end, mw: float | None, **overrides) -> dict:
    defaults = {
        "notice_id": notice_id,
        "measure_id": notice_id,
        "region": "DE",
        "published_at": hour(0),
    }
    labels = {"direction": "Down", "production_type": "Solar", "reason": "Congestion"}
    return (
        defaults
        | labels
        | {"starts_at": start, "ends_at": end, "power_mw": mw}
        | overrides
    )


def make_region_payload(
    payload_id: int, region: str, time_zone: str, body: str | None = None, **overrides
) -> dict:
    return (
        make_payload(
            payload_id, body, region=region, time_zone=time_zone, capacity_mw=100.0
        )
        | overrides
    )


def test_ingest_aggregates_hourly_and_zero_fills_hours_without_curtailment(
    spark, tmp_path, warehouse
):
    readings = [
        make_reading(hour(0), "Wind Offshore", 10),
        make_reading(hour(0), "Wind Onshore", 999, resolution_minutes=30),
        make_reading(
            hour(0), " wind ONSHORE", 30, resolution_minutes=30, landed_at=hour(51)
        ),
        *[make_reading(hour(0.5), "Wind Onshore", 60, resolution_minutes=15)] * 2,
        make_reading(hour(0.75), "Wind Onshore", NAN, resolution_minutes=15),
        make_reading(hour(0), "Fossil Gas", 500),
        make_reading(hour(3), "Solar", 1),
        make_reading(None, "Solar", 7),
        make_reading(hour(0), None, 100),
        make_reading(hour(3), None, 80),
        make_reading(hour(0), "Solar", 5, region="nowhere"),
    ]
    measures = [
        *[measure(1, hour(0.5), hour(2), 800)] * 2,
        measure(
            2,
            hour(1),
            hour(1.25),
            2,
            reason="surplus ",
            production_type="Wind Offshore",
        ),
        measure(3, hour(1), hour(2), 2, reason="Trial run"),
        measure(4, hour(1), hour(2), 50, direction="Up"),
        measure(5, hour(1), hour(2), 50, production_type="Fossil Gas"),
        measure(6, hour(2), hour(9), 70),
        measure(7, hour(2), hour(9), 0, measure_id=6),
        measure(8, hour(2), hour(1), 1),
        measure(9, None, hour(1), 1),
        measure(10, hour(1), hour(2), NAN),
        measure(11, hour(20), hour(21), 4),
    ]
    payloads = [
        make_region_payload(1, "DE", "Europe/Berlin"),
        make_region_payload(2, "nowhere", "UTC"),
        make_region_payload(3, "nowhere", "Mars/Olympus"),
    ]
    data_dir = write_feeds(
        tmp_path,
        foreign_readings=readings,
        redispatch_measures=measures,
        foreign_weather_payloads=payloads,
    )

    expected = [
        ("DE", hour(0), 400, 400, 0, None, 50, 100),
        ("DE", hour(1), 802.5, 800, 0.5, None, None, None),
        ("DE", hour(2), 0, 0, 0, None, None, None),
        ("DE", hour(3), 0, 0, 0, 1, None, 80),
        ("DE", hour(20), 4, 4, 0, None, None, None),
    ]
    assert_rows_equal(foreign_feed_ingest(spark, data_dir, warehouse.root), expected)
    quarantined = (
        market_warehouse(warehouse)
        .read(REDISPATCH_QUARANTINE)
        .select("measure_id", "status")
    )
    assert_rows_equal(
        quarantined, [(8, "bad_time"), (9, "bad_time"), (10, "bad_value")]
    )


@pytest.mark.parametrize(
    ("kinds", "missing"),
    [(["Solar"], "load"), (["Solar", None], "foreign_weather_payloads")],
)
def test_refresh_publishes_nothing_when_load_or_weather_is_missing(
    spark, tmp_path, warehouse, kinds, missing
):
    readings = [make_reading(hour(0), kind, 1) for kind in kinds]
    payloads = [make_region_payload(1, "DE", "Europe/Berlin")]
    data_dir = write_feeds(
        tmp_path, foreign_readings=readings, foreign_weather_payloads=payloads
    )
    with pytest.raises(NoDataError, match=f"'{missing}'"):
        foreign_market_refresh(spark, data_dir, warehouse.root)
    assert not Path(warehouse.root).exists()


def test_hourly_aggregation_uses_one_shuffle(spark):
    rows = [
        make_reading(hour(0), "Solar", 9),
        make_reading(hour(0), "Solar", 2, landed_at=hour(51)),
    ]
    rows += [
        make_reading(hour(0.5), "Solar", 4),
        make_reading(hour(0), "Wind Onshore", 5),
        make_reading(hour(0), None, 7),
    ]
    readings = feed(spark, "foreign_readings", rows)
    assert [
        get_physical_plan(transform(readings)).count(") Exchange")
        for transform in (as_fuel_mix, as_load_readings)
    ] == [1, 1]
    assert_rows_equal(as_fuel_mix(readings), [("DE", hour(0), 3, 5)])
