"""Classify the cause of curtailment for historical hours, forecast hours, requested hours and events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridspill.defaults import TODAY
from gridspill.functions.clock import utc_midnight
from gridspill.operators.causes import (
    answer_requests,
    find_events,
    tag_coming_hours,
    tag_hours,
)
from gridspill.plans.grid_data import GridData, Source


def root_cause_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Tag each historical hour as transmission or oversupply. The operator's published cause overrides the rule."""
    data = GridData.of(spark, source)
    return tag_hours(data.curtailment(), data.feed("cause_notices"))


def forecast_hour_causes(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Tag each of the next 48 hours with its region's historically dominant cause at that hour of day."""
    data = GridData.of(spark, source)
    return tag_coming_hours(data.curtailment(), utc_midnight(today), zone=data.zone)


def root_cause_lookup(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Look up the cause of each historical or forecast hour in the request log, accepting mixed timestamp formats."""
    data = GridData.of(spark, source)
    origin = utc_midnight(today)
    # Both tagging steps read exactly these rows, so Spark scans and aggregates the reports only once.
    history = data.curtailment().filter(
        col("region").isNotNull() & (col("timestamp") < lit(origin))
    )
    historical_tags = tag_hours(history, data.feed("cause_notices"))
    forecast_tags = tag_coming_hours(history, origin, zone=data.zone)
    return answer_requests(
        data.feed("cause_requests"), historical_tags, forecast_tags, origin
    )


def curtailment_events(
    spark: SparkSession, source: Source, threshold_mwh: float = 0.0
) -> DataFrame:
    """Group consecutive curtailed hours into events and tag each event with its cause."""
    return find_events(GridData.of(spark, source).curtailment(), threshold_mwh)
