"""Streams that maintain the three hourly tables. Read their results with ``gridspill.plans.stored.read_hourly``."""

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridspill.operators.curtailment import extract_curtailment_amounts
from gridspill.operators.generation import aggregate_readings, union_readings
from gridspill.operators.revisions import revised_report_hours
from gridspill.operators.weather import extract_archive_readings
from gridspill.plans.revisions import require_revisable
from gridspill.plans.stored import CURTAILMENT, GENERATION_LOAD, WEATHER
from gridspill.sources.verdicts import drop_valid_bodies
from gridspill.sources.warehouse import Warehouse
from gridspill.sources.weather_payloads import (
    ARCHIVE,
    WEATHER_QUARANTINE,
    validate_payloads,
)
from gridspill.streaming.batches import (
    CATCH_UP,
    Batch,
    Pace,
    cached,
    read_landing,
    start_stream,
)


def stream_curtailment(
    warehouse: Warehouse, landing_dir: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Stream curtailment reports into the hourly table, handling late data and hours split across batches."""
    reports = read_landing(warehouse.spark, landing_dir, "curtailment_reports", pace)
    return start_stream(
        warehouse,
        "curtailment_reports",
        reports,
        lambda batch: append_reports(batch, CURTAILMENT),
        pace,
    )


def append_reports(batch: Batch, table: str) -> None:
    """Add a batch of curtailment reports to a table of hourly sums."""
    batch.add(table, extract_curtailment_amounts(batch.rows))


def stream_revisions(
    warehouse: Warehouse, landing_dir: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Apply report revisions to a table built by ``store_revisable``. They may span batches and arrive out of order."""

    def process_batch(batch: Batch) -> None:
        batch.add(CURTAILMENT, revised_report_hours(batch.rows))

    require_revisable(warehouse)
    revisions = read_landing(
        warehouse.spark, landing_dir, "curtailment_revisions", pace
    )
    return start_stream(
        warehouse, "curtailment_revisions", revisions, process_batch, pace
    )


def stream_generation_load(
    warehouse: Warehouse,
    fuel_landing_dir: str,
    load_landing_dir: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Maintain hourly generation and load from two feeds, either of which may lag the other.

    The table stores sums and counts, so an hour split across batches gets the mean of all its readings. Gaps are filled
    at read time, because one late reading can extend a region's time range into weeks that the batch does not touch.
    """

    def process_batch(batch: Batch) -> None:
        batch.add(GENERATION_LOAD, aggregate_readings(batch.rows))

    fuel_mix = read_landing(warehouse.spark, fuel_landing_dir, "fuel_mix", pace)
    load = read_landing(warehouse.spark, load_landing_dir, "load_readings", pace)
    return start_stream(
        warehouse,
        "generation_load_readings",
        union_readings(fuel_mix, load),
        process_batch,
        pace,
    )


def stream_weather(
    warehouse: Warehouse, landing_dir: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Upsert archive responses into the weather table and quarantine invalid ones.

    Each stored hour records which fetch it came from, so an older response that arrives late does not overwrite it.
    """

    def process_batch(batch: Batch) -> None:
        with cached(drop_valid_bodies(validate_payloads(batch.rows))) as validated:
            batch.quarantine(WEATHER_QUARANTINE, validated)
            batch.add(WEATHER, extract_archive_readings(validated))

    payloads = read_landing(warehouse.spark, landing_dir, "weather_payloads", pace)
    return start_stream(
        warehouse,
        "weather_archive",
        payloads.filter(col("endpoint") == ARCHIVE),
        process_batch,
        pace,
    )
