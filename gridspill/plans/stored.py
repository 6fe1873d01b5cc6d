"""Names, readers and writers for the three hourly warehouse tables.

A table is either fully overwritten or loaded incrementally. Increments are append-only, so write cost scales with the
new data. Partial rows for the same hour are merged on read until compaction persists the merged result.
"""

from collections.abc import Iterable
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame

from gridspill.errors import NoDataError
from gridspill.operators.curtailment import sum_by_timestamp
from gridspill.operators.generation import (
    merge_reading_aggregates,
    generation_load_from_aggregates,
)
from gridspill.operators.revisions import merge_version_parts, sum_report_hours
from gridspill.operators.weather import FETCH_ORDER, keep_latest_readings
from gridspill.sources.warehouse import Progress, Warehouse, utc_week, week_of

CURTAILMENT = "curtailment"
GENERATION_LOAD = "generation_load"
WEATHER = "weather"

SERIES_KEY = {CURTAILMENT: "region", GENERATION_LOAD: "region", WEATHER: "point_id"}

_UNCOMPACTED_KEY = "in_parts"

_REPORT_HOURS_PER_TASK = 250_000


def read_hourly(warehouse: Warehouse, table: str) -> DataFrame:
    """Read an hourly table with its public schema, regardless of which job maintains it.

    Jobs that update a table in place store partial rows and lineage columns; these are merged and dropped here.
    """
    stored = read_compacted(warehouse, table)
    if "revised_at" in stored.columns:
        return sum_report_hours(stored)
    if "fuel_rows" in stored.columns:
        return generation_load_from_aggregates(stored)
    return stored.drop(*FETCH_ORDER, "position")


def read_compacted(
    warehouse: Warehouse, table: str, weeks: Iterable[date] | None = None
) -> DataFrame:
    """Read a table, or selected week partitions, merging any uncompacted increments."""
    is_uncompacted = warehouse.progress(table).get(_UNCOMPACTED_KEY)
    stored = warehouse.read(table, weeks)
    # Check the flag again, because an increment or a compaction may commit while the table is being opened.
    return (
        _merge_increments(_repartition_by_region(stored))
        if is_uncompacted or warehouse.progress(table).get(_UNCOMPACTED_KEY)
        else stored
    )


def append_increment(
    warehouse: Warehouse,
    table: str,
    increment: DataFrame,
    progress: Progress | None = None,
) -> None:
    """Pre-aggregate new amounts, reading aggregates, report hours or weather readings, and append them to the table."""
    warehouse.append(
        table,
        _merge_increments(increment),
        _partition_week(increment),
        {**(progress or {}), _UNCOMPACTED_KEY: True},
    )


def compact(warehouse: Warehouse, table: str) -> list[date]:
    """Atomically compact the week partitions that contain multiple increments, and return those weeks."""
    if not warehouse.progress(table).get(_UNCOMPACTED_KEY):
        return []
    weeks = sorted(
        week
        for week, part_count in warehouse.parts_by_week(table).items()
        if part_count > 1
    )
    merged = _merge_increments(warehouse.read(table, weeks))
    warehouse.replace_weeks(
        table, merged, _partition_week(merged), weeks, {_UNCOMPACTED_KEY: False}
    )
    return weeks


def guard_empty_overwrite(
    warehouse: Warehouse, table: str, valid_df: DataFrame
) -> None:
    """Raise ``NoDataError`` if a non-empty table would be rebuilt from empty input, for example after an outage."""
    if (
        warehouse.exists(table)
        and valid_df.isEmpty()
        and not warehouse.read(table).isEmpty()
    ):
        raise NoDataError(f"there is nothing usable to replace table '{table}' with")


def store_hourly(
    warehouse: Warehouse, table: str, rows: DataFrame, mode: str = "replace"
) -> DataFrame:
    """Write an hourly table partitioned by week, log the written and total row counts, and return the stored table."""
    warehouse.write(table, rows, mode, utc_week())
    return warehouse.read(table)


def sort_within_series(table: str, rows: DataFrame) -> DataFrame:
    """Repartition by series key and sort each series by timestamp. A global sort would require a sampling pass."""
    return rows.repartition(SERIES_KEY[table]).sortWithinPartitions(
        SERIES_KEY[table], "timestamp"
    )


def _repartition_by_region(df: DataFrame) -> DataFrame:
    """Repartition report hours by region, sized by row count, so downstream aggregations share a single shuffle."""
    if "revised_at" not in df.columns:
        return df
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(ceil(df.count() / _REPORT_HOURS_PER_TASK), min_partitions), "region"
    )


def _merge_increments(parts: DataFrame) -> DataFrame:
    if "revised_at" in parts.columns:
        return merge_version_parts(parts)
    if "fuel_rows" in parts.columns:
        return merge_reading_aggregates(parts)
    if "position" in parts.columns:
        return keep_latest_readings(parts)
    return sum_by_timestamp(parts)


def _partition_week(rows: DataFrame) -> Column:
    """Return the partition week, from the report date for revisable tables and from the timestamp otherwise.

    This keeps all partial rows for a key in the same partition.
    """
    return week_of("report_date") if "revised_at" in rows.columns else utc_week()
