"""Streams that derive curtailment events and baseline forecast errors from curtailment reports.

Each stream maintains its own table of hourly sums, so it can run, fail and restart independently of the others.
"""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, when
from pyspark.sql.streaming import StreamingQuery

from gridspill.defaults import LOCAL_TIMEZONE
from gridspill.functions.clock import local_date, add_hours
from gridspill.models.evaluation import daily_baseline_errors
from gridspill.operators.causes import find_events
from gridspill.operators.curtailment import extract_curtailment_amounts
from gridspill.operators.features import LAG_HOURS
from gridspill.plans.stored import read_compacted
from gridspill.sources.warehouse import (
    Warehouse,
    utc_week,
    week_of,
    collect_distinct_weeks,
)
from gridspill.streaming.batches import (
    CATCH_UP,
    Batch,
    Pace,
    cached,
    read_landing,
    start_stream,
)
from gridspill.streaming.tables import append_reports

EVENTS = "curtailment_events"
EVENT_HOURS = "curtailment_event_hours"
BASELINE_ERRORS = "baseline_errors"
BASELINE_ERROR_HOURS = "baseline_error_hours"

_WEEK = timedelta(days=7)


def stream_events(
    warehouse: Warehouse,
    landing_dir: str,
    pace: Pace = CATCH_UP,
    threshold_mwh: float = 0.0,
) -> StreamingQuery:
    """Maintain the ``curtailment_events`` table, recomputing events that late reports extend, merge or split."""

    def process_batch(batch: Batch) -> None:
        append_reports(batch, EVENT_HOURS)
        if batch.is_new_to(EVENTS):
            _recompute_events(batch, threshold_mwh)
        batch.expire_if_due(EVENTS)

    reports = read_landing(warehouse.spark, landing_dir, "curtailment_reports", pace)
    return start_stream(warehouse, EVENTS, reports, process_batch, pace)


def stream_baseline_errors(
    warehouse: Warehouse,
    landing_dir: str,
    pace: Pace = CATCH_UP,
    timezone: str = LOCAL_TIMEZONE,
) -> StreamingQuery:
    """Maintain the ``baseline_errors`` table. A late report updates its own day and the day forecast from it."""

    def process_batch(batch: Batch) -> None:
        append_reports(batch, BASELINE_ERROR_HOURS)
        if batch.is_new_to(BASELINE_ERRORS):
            _recompute_baseline_errors(batch, timezone)
        batch.expire_if_due(BASELINE_ERRORS)

    reports = read_landing(warehouse.spark, landing_dir, "curtailment_reports", pace)
    return start_stream(warehouse, BASELINE_ERRORS, reports, process_batch, pace)


def _recompute_events(batch: Batch, threshold_mwh: float) -> None:
    """Recompute events for each region in the batch, from the first event its earliest changed hour could affect.

    Events are partitioned by the week in which they end. Events that ended before the change are unaffected, so older
    partitions are neither read nor written, and hourly data is read only as far back as the earliest affected event.
    """
    warehouse = batch.warehouse
    end_week = utc_week("event_end")
    if not warehouse.exists(EVENTS):
        events = find_events(read_compacted(warehouse, EVENT_HOURS), threshold_mwh)
        warehouse.replace(EVENTS, events, end_week, batch.progress)
        return

    new_amounts = extract_curtailment_amounts(batch.rows)
    changed_weeks = collect_distinct_weeks(new_amounts, utc_week())
    if not changed_weeks:
        return
    # An event ends either in the week of its last hour or exactly at the start of the next week.
    hour_weeks = warehouse.weeks(EVENT_HOURS)
    affected_weeks = {
        week
        for stored in hour_weeks
        for week in (stored, stored + _WEEK)
        if week >= changed_weeks[0]
    }
    events = warehouse.read(EVENTS, affected_weeks)

    earliest_changes = new_amounts.groupBy("region").agg(
        F.min("timestamp").alias("changed")
    )
    affected_event_start = when(col("event_end") >= col("changed"), col("event_start"))
    cutoffs = earliest_changes.join(events, "region", "left").groupBy("region")
    with cached(
        cutoffs.agg(F.min(least("changed", affected_event_start)).alias("restart"))
    ) as cutoffs:
        first_week = collect_distinct_weeks(cutoffs, utc_week("restart"))[0]
        hourly = read_compacted(
            warehouse, EVENT_HOURS, [week for week in hour_weeks if week >= first_week]
        )
        recomputed = find_events(
            hourly.join(cutoffs, "region").filter(col("timestamp") >= col("restart")),
            threshold_mwh,
        )
        is_unaffected = col("restart").isNull() | (col("event_start") < col("restart"))
        unaffected = (
            events.join(cutoffs, "region", "left").filter(is_unaffected).drop("restart")
        )
        warehouse.replace_weeks(
            EVENTS,
            unaffected.unionByName(recomputed),
            end_week,
            affected_weeks,
            batch.progress,
        )


def _recompute_baseline_errors(batch: Batch, timezone: str) -> None:
    """Recompute errors for the local weeks that contain an hour in the batch or the hour forecast from it."""
    affected_hour = explode(
        array("timestamp", add_hours("timestamp", LAG_HOURS))
    ).alias("timestamp")
    weeks = collect_distinct_weeks(
        extract_curtailment_amounts(batch.rows).select(affected_hour).distinct(),
        week_of(local_date("timestamp", timezone)),
    )
    # A local week plus the preceding day spans at most three UTC weeks.
    weeks_to_read = {week + offset * _WEEK for week in weeks for offset in (-1, 0, 1)}
    hourly = read_compacted(batch.warehouse, BASELINE_ERROR_HOURS, weeks_to_read)
    errors = daily_baseline_errors(hourly, timezone).filter(week_of("day").isin(weeks))
    batch.warehouse.replace_weeks(
        BASELINE_ERRORS, errors, week_of("day"), weeks, batch.progress
    )
