"""Builders for small test feeds. All reports, responses and plants built here are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspill.defaults import LOCAL_TIMEZONE
from gridspill.sources.schemas import FEED_SCHEMAS

NAN = float("nan")
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
PACIFIC = ZoneInfo(LOCAL_TIMEZONE)

CURTAILMENT_SCHEMA = "region string, timestamp timestamp, total_curtailed_mwh double, transmission_mwh double, oversupply_mwh double"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after a fixed Monday at midnight UTC."""
    return utc("2026-01-05") + offset * HOUR


def local_hours(start_date: date, days: int = 1) -> list[datetime]:
    """Return the UTC start of every hour in ``days`` local days, beginning on ``start_date``."""
    start, end = (
        datetime.combine(day, time(), PACIFIC).astimezone(UTC)
        for day in (start_date, start_date + days * DAY)
    )
    return [start + offset * HOUR for offset in range((end - start) // HOUR)]


def make_daily_row(start: datetime | None, **fields) -> dict:
    """Build a row for any daily feed. By default it is reported for the local date of ``start`` and lands a day later."""
    reference_time = start or hour(12)
    defaults = {
        "region": "A",
        "report_date": reference_time.astimezone(PACIFIC).date(),
        "landed_at": reference_time + DAY,
    }
    return defaults | {"interval_start": start} | fields


def make_report(
    start: datetime | None, mwh: float | None, reason: str | None = "Local", **fields
) -> dict:
    return make_daily_row(
        start, curtailment_mwh=mwh, curtailment_reason=reason, **fields
    )


def make_weather_body(
    times: Sequence[datetime], value: float | None = 1.0, **arrays
) -> str:
    hourly = {"time": [f"{ts:%Y-%m-%dT%H:%M}" for ts in times]}
    for name in (
        "temperature_2m",
        "shortwave_radiation",
        "wind_speed_10m",
        "cloud_cover",
    ):
        hourly[name] = [value] * len(times)
    return json.dumps({"latitude": 36.0, "hourly": hourly | arrays})


def make_payload(payload_id: int, body: str | None, **fields) -> dict:
    defaults = {
        "point_id": 1,
        "endpoint": "archive",
        "fetched_at": hour(0),
        "http_status": 200,
    }
    dates = {"start_date": hour(0).date(), "end_date": hour(0).date()}
    return {"payload_id": payload_id, "body": body} | defaults | dates | fields


def make_report_file(file_id: int, body: str | None, **fields) -> dict:
    defaults = {
        "feed": "load",
        "region": "A",
        "report_date": date(2026, 3, 8),
        "fetched_at": hour(0),
        "http_status": 200,
    }
    return {"file_id": file_id, "body": body} | defaults | fields


def make_plant(plant_id: int, mw: float | None, **fields) -> dict:
    defaults = {"region": "A", "fuel_type": "Solar", "operating_date": date(2020, 1, 1)}
    return (
        {
            "plant_id": plant_id,
            "nameplate_mw": mw,
            "latitude": 36.0,
            "longitude": -119.0,
        }
        | defaults
        | fields
    )


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pyarrow.Table:
    """Build an Arrow table from positional rows or mappings. Columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def feed(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return make_df(spark, FEED_SCHEMAS[name], rows)


def curtailment(
    spark: SparkSession, totals: Mapping[datetime, float], region: str = "A"
) -> DataFrame:
    """Build an hourly table with all curtailment attributed to oversupply."""
    return make_df(
        spark,
        CURTAILMENT_SCHEMA,
        [(region, ts, mwh, 0.0, mwh) for ts, mwh in totals.items()],
    )


def write_feed_file(
    directory: Path, name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Write feed rows to a new Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        make_arrow_table(FEED_SCHEMAS[name], rows),
        directory / f"{uuid.uuid4().hex}.parquet",
    )


def write_feeds(data_dir: Path, **feeds: Iterable[Mapping | Sequence]) -> str:
    """Write every feed to ``data_dir`` and return its path. Feeds that are not provided are written empty."""
    for name in FEED_SCHEMAS:
        write_feed_file(data_dir / f"{name}.parquet", name, feeds.get(name, []))
    return str(data_dir)
