"""The sample feeds plus synthetic regions that cover the feeds' edge cases around the autumn DST transition."""

import random
import shutil
from datetime import date, timedelta
from pathlib import Path

from gridspill.sources.schemas import FEED_SCHEMAS
from tests.builders import (
    DAY,
    HOUR,
    NAN,
    make_daily_row,
    local_hours,
    make_payload,
    make_plant,
    make_report,
    make_report_file,
    utc,
    make_weather_body,
    write_feeds,
)

SPECIAL_CHARS_REGION = ' Zoné, "odd" '
TWIN_REGION = "twin"
UNLISTED_REGION = ""
NO_REPORTS_REGION = "silent"

HOURS = local_hours(date(2025, 10, 24), days=12)
FORECAST_ORIGIN = utc("2026-03-29")


def write_edge_case_feeds(sample_dir: str, data_dir: Path) -> str:
    rng = random.Random(7)
    write_feeds(
        data_dir,
        curtailment_reports=_build_reports(rng),
        curtailment_revisions=_build_revisions(),
        fuel_mix=_readings(
            rng, HOURS[3:], solar_mw=[-2.0, 40.0, 90.0], wind_mw=[0.0, 7.5, 30.0]
        ),
        load_readings=_readings(rng, HOURS[:-5], load_mw=[100.0, 120.0, 180.0]),
        load_forecasts=_build_load_forecasts(),
        report_files=_build_report_files(),
        weather_payloads=_build_payloads(rng),
        weather_points=[
            (1, SPECIAL_CHARS_REGION, 36.0, -119.5),
            (2, SPECIAL_CHARS_REGION, 36.0, -118.5),
            (3, NO_REPORTS_REGION, 0.0, 0.0),
        ],
        grid_regions=[
            (SPECIAL_CHARS_REGION, "odd grid", 1),
            (TWIN_REGION, "odd grid", 1),
            (NO_REPORTS_REGION, "UNASSIGNED", 3),
        ],
        plants=_build_plants(),
        cause_notices=_build_notices(),
        cause_requests=_build_requests(),
    )
    for name in FEED_SCHEMAS:
        shutil.copyfile(
            Path(sample_dir, f"{name}.parquet"),
            data_dir / f"{name}.parquet" / "sample.parquet",
        )
    return str(data_dir)


def _build_reports(rng: random.Random) -> list[dict]:
    rows = [
        make_report(
            start,
            rng.choice([0.0, 0.0, 1.0, 2.0, 2.0, 8.5, -1.0, None, NAN]),
            rng.choice(["Local", "LOCAL", "System", "system", " Local", "", None]),
            region=region,
            plant_id=rng.choice([1, 2, 3, 4, 5, 99, None]),
            fuel_type=rng.choice(["Solar", "WIND", "Tidal", None]),
            curtailment_mw=rng.choice([0.0, 3.0, 9.0, None, NAN]),
        )
        for region in (SPECIAL_CHARS_REGION, TWIN_REGION, UNLISTED_REGION)
        for start in HOURS
        for _ in range(rng.choices([0, 1, 3], [1, 5, 10])[0])
    ]
    edge_cases = [
        make_report(None, 4.0, region=SPECIAL_CHARS_REGION),
        make_report(
            HOURS[200] + timedelta(minutes=17, microseconds=1),
            50.0,
            region=SPECIAL_CHARS_REGION,
        ),
        make_report(
            HOURS[224] + timedelta(minutes=17, microseconds=1),
            5.0,
            region=SPECIAL_CHARS_REGION,
        ),
        make_report(
            HOURS[30], 3.0, region=SPECIAL_CHARS_REGION, report_date=date(2025, 12, 24)
        ),
        make_report(
            HOURS[31], 3.0, region=SPECIAL_CHARS_REGION, report_date=date(2026, 3, 30)
        ),
        make_report(FORECAST_ORIGIN - HOUR, -3.0, region="only negative"),
        make_report(FORECAST_ORIGIN, 3.0, region="only future"),
        make_report(None, 3.0, region="only untimed"),
    ]
    return rows + rows[:40] + rows[:10] + edge_cases


def _build_revisions() -> list[dict]:
    first = {"region": SPECIAL_CHARS_REGION, "landed_at": utc("2025-12-01")}
    second = {"region": SPECIAL_CHARS_REGION, "landed_at": utc("2025-12-02")}
    return [
        make_report(HOURS[30], 11.0, **first),
        make_report(HOURS[32], 12.0, **second),
        make_report(HOURS[32], 12.0, **second),
        make_report(None, 1.0, report_date=date(2025, 10, 27), **first),
        make_report(HOURS[0] - DAY, 6.0, **first),
        make_report(
            HOURS[100], 9.0, region=SPECIAL_CHARS_REGION, landed_at=utc("2020-01-01")
        ),
    ]


def _readings(
    rng: random.Random, hours: list, **values_by_column: list[float]
) -> list[dict]:
    rows = [
        make_daily_row(
            start + timedelta(minutes=rng.choice([0, 20, 59])),
            region=region,
            **{
                name: rng.choice(values * 4 + [None, NAN])
                for name, values in values_by_column.items()
            },
        )
        for region in (SPECIAL_CHARS_REGION, TWIN_REGION)
        for start in hours
        for _ in range(rng.choices([0, 1, 2], [1, 5, 10])[0])
    ]
    return [
        *rows,
        make_daily_row(None, region=SPECIAL_CHARS_REGION),
        make_daily_row(hours[0], region=f"only {len(values_by_column)}"),
    ]


def _build_load_forecasts() -> list[tuple]:
    return [
        (SPECIAL_CHARS_REGION, FORECAST_ORIGIN - DAY, FORECAST_ORIGIN, 100.0),
        (SPECIAL_CHARS_REGION, FORECAST_ORIGIN, FORECAST_ORIGIN, NAN),
        (SPECIAL_CHARS_REGION, FORECAST_ORIGIN, FORECAST_ORIGIN + HOUR, 110.0),
        (SPECIAL_CHARS_REGION, FORECAST_ORIGIN, FORECAST_ORIGIN + HOUR, 120.0),
        (SPECIAL_CHARS_REGION, FORECAST_ORIGIN + HOUR, FORECAST_ORIGIN + HOUR, 130.0),
        (SPECIAL_CHARS_REGION, FORECAST_ORIGIN, FORECAST_ORIGIN + 1.5 * HOUR, 140.0),
        (SPECIAL_CHARS_REGION, FORECAST_ORIGIN, FORECAST_ORIGIN + 48 * HOUR, 150.0),
    ]


def _build_report_files() -> list[dict]:
    dst_start = "2026-03-08 03:00:00-07:00"
    return [
        make_report_file(
            1,
            f"Load,Interval Start\r\n\r\n5,{dst_start}\r\n,2026-03-08 17:30:00+05:30\r\n7,\r\n",
            region=SPECIAL_CHARS_REGION,
        ),
        make_report_file(
            2,
            f"Interval Start,Load\n{dst_start},1e3",
            region=SPECIAL_CHARS_REGION,
            fetched_at=FORECAST_ORIGIN,
        ),
        make_report_file(
            3,
            f"Wind,Coal,Interval Start,Solar\n1.5,n/a,{dst_start},-2",
            region=SPECIAL_CHARS_REGION,
            feed="fuel_mix",
        ),
        make_report_file(
            4,
            "Interval Start,Curtailment Reason,Curtailment MWH",
            region=UNLISTED_REGION,
            feed="curtailment",
        ),
        make_report_file(5, "Interval Start,Load", region=TWIN_REGION, feed="Load"),
    ]


def _build_payloads(rng: random.Random) -> list[dict]:
    def make_archive(payload_id: int, point_id: int, hours: list) -> dict:
        irradiance = [
            rng.choice([0.0, -1.0, 100.0, 250.0, 799.5] * 3 + [None]) for _ in hours
        ]
        return make_payload(
            payload_id,
            make_weather_body(hours, 3.6, shortwave_radiation=irradiance),
            point_id=point_id,
        )

    def make_forecast(
        payload_id: int, hour_offsets: list[int], value: float | None
    ) -> dict:
        body = make_weather_body(
            [FORECAST_ORIGIN + offset * HOUR for offset in hour_offsets],
            value,
            cloud_cover=list(range(len(hour_offsets))),
        )
        return make_payload(
            payload_id, body, endpoint="forecast", start_date=FORECAST_ORIGIN.date()
        )

    overlapping = [
        make_archive(1, 1, HOURS[:250]),
        make_archive(2, 1, HOURS[240:] + HOURS[-2:]),
        make_archive(3, 2, HOURS[100:]),
    ]
    edge_cases = [
        make_archive(4, 9, HOURS[:3]),
        make_archive(5, 1, [FORECAST_ORIGIN, FORECAST_ORIGIN + 0.5 * HOUR]),
        make_payload(6, "{}", point_id=3),
    ]
    return (
        overlapping * 2
        + edge_cases
        + [
            make_forecast(7, list(range(48)), 1.0),
            make_forecast(8, [-1, 0, 0, 1, 47, 48], 2.0),
        ]
    )


def _build_plants() -> list[dict]:
    day = date(2025, 11, 2)
    return [
        make_plant(1, 10.1, region=SPECIAL_CHARS_REGION),
        make_plant(
            2,
            20.2,
            region=SPECIAL_CHARS_REGION,
            fuel_type="WIND",
            latitude=36.08,
            operating_date=day,
        ),
        make_plant(
            3,
            0.3,
            region=SPECIAL_CHARS_REGION,
            latitude=36.16,
            longitude=-118.99,
            retirement_date=day,
        ),
        make_plant(4, NAN, region=SPECIAL_CHARS_REGION, latitude=37.0),
        make_plant(5, 5.0, region=TWIN_REGION, fuel_type=None, latitude=NAN),
        make_plant(
            6,
            5.0,
            region=SPECIAL_CHARS_REGION,
            operating_date=None,
            retirement_date=day,
        ),
        make_plant(
            7,
            5.0,
            region=SPECIAL_CHARS_REGION,
            operating_date=day,
            retirement_date=day - DAY,
        ),
        make_plant(8, None, region="only plants"),
    ]


def _build_notices() -> list[tuple]:
    causes = ["oversupply", "TRANSMISSION", " oversupply", None]
    return [
        (notice_id, SPECIAL_CHARS_REGION, HOURS[5], FORECAST_ORIGIN, cause, None)
        for notice_id, cause in enumerate(causes)
    ]


def _build_requests() -> list[tuple]:
    times = [
        "2025-10-24T12:59",
        "2025-10-24T17:30:59+05:30",
        "2025-11-02T01:30-08:00",
        "2026-03-30T23:00Z",
    ]
    times += [
        "2026-03-31T00:00Z",
        "2026-02-30T00:00",
        "2026-03-01T24:00",
        " 2026-03-01T00:00",
        "",
        None,
    ]
    rows = [
        (request_id, SPECIAL_CHARS_REGION, FORECAST_ORIGIN, time)
        for request_id, time in enumerate(times)
    ]
    return [*rows, rows[0], (99, None, FORECAST_ORIGIN, times[0])]
