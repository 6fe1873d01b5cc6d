"""Normalize European market feeds to the internal feed schemas so that the same jobs can process both markets.

Generation and load arrive in long format, and values may be resent later. Curtailment arrives as redispatch measures:
orders to decrease or increase a plant's output for minutes or days, which later notices can revise. Label matching
ignores case and surrounding spaces.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    lower,
    trim,
    try_divide,
    try_make_timestamp,
    when,
)

from gridspill.functions.causes import OVERSUPPLY_REASON, TRANSMISSION_REASON
from gridspill.functions.clock import (
    epoch_hour,
    floor_to_hour,
    epoch_hour_to_timestamp,
    hours_between,
    add_hours,
)
from gridspill.functions.measures import nan_to_null
from gridspill.operators.selection import latest_by
from gridspill.operators.timeseries import explode_hours
from gridspill.sources.verdicts import OK

# Labels used by the source feeds, normalized to lowercase.
GENERATION, LOAD = "generation", "load"
SOLAR_TYPES = ("solar",)
WIND_TYPES = ("wind onshore", "wind offshore")
DIRECTION_DOWN = "down"
CONGESTION, SURPLUS = "congestion", "surplus"


def get_region_settings(payloads_df: DataFrame) -> DataFrame:
    """Return each region's ``point_id``, ``capacity_mw`` and ``time_zone`` from its latest weather request.

    Failed requests also count. Regions with an unknown time zone are dropped, as their local dates are undefined.
    """
    requests_df = payloads_df.select(
        "region", "payload_id", "point_id", "capacity_mw", "time_zone"
    )
    time_zone_probe = try_make_timestamp(
        *map(lit, (2020, 1, 1, 12, 0, 0)), col("time_zone")
    )
    return (
        latest_by(requests_df, ["region"], ["payload_id"])
        .filter(time_zone_probe.isNotNull())
        .drop("payload_id")
    )


def as_fuel_mix(readings: DataFrame) -> DataFrame:
    """Aggregate solar and wind generation to one row per region and hour.

    Production types are averaged separately, so a missing offshore wind interval does not lower the wind total.
    """
    production_type = col("kind")
    power = col("power_mw")
    return (
        _hourly_power(
            readings.filter(col("feed") == GENERATION),
            _normalize_label("production_type"),
        )
        .groupBy("region", "interval_start")
        .agg(
            F.sum(when(production_type.isin(*SOLAR_TYPES), power)).alias("solar_mw"),
            F.sum(when(production_type.isin(*WIND_TYPES), power)).alias("wind_mw"),
        )
    )


def as_load_readings(readings: DataFrame) -> DataFrame:
    """Aggregate load readings to one row per region and hour."""
    return _hourly_power(
        readings.filter(col("feed") == LOAD), lit(LOAD)
    ).withColumnRenamed("power_mw", "load_mw")


def validate_measures(notices_df: DataFrame) -> DataFrame:
    """Return the latest notice for each measure, with a ``status`` of ``bad_time``, ``bad_value`` or ``ok``."""
    value_status = when(
        (col("power_mw") >= 0) & (col("power_mw") < float("inf")), OK
    ).otherwise("bad_value")
    status = when(col("starts_at") < col("ends_at"), value_status).otherwise("bad_time")
    return latest_by(
        notices_df, ["measure_id"], ["published_at", "notice_id"]
    ).withColumn("status", status)


def as_curtailment_reports(validated_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Explode downward solar and wind measures into hourly reports, and add a zero row for every hour the feeds cover.

    Measures list only curtailed hours. Between a region's first and last reading, an hour without a measure had no
    curtailment. Without the zero rows, forecast models would learn that every hour is curtailed.
    """
    is_renewable = _normalize_label("production_type").isin(*SOLAR_TYPES, *WIND_TYPES)
    is_active = (col("status") == OK) & (col("power_mw") > 0)
    measures_df = validated_df.filter(
        is_active & (_normalize_label("direction") == DIRECTION_DOWN) & is_renewable
    )
    hour_start = epoch_hour_to_timestamp(col("hour"))
    reason = _normalize_label("reason")
    duration = hours_between(
        greatest("starts_at", hour_start), least("ends_at", add_hours(hour_start, 1))
    )
    hourly_df = explode_hours(
        measures_df, "hour", epoch_hour("starts_at"), epoch_hour("ends_at")
    ).filter(duration > 0)
    reports_df = hourly_df.select(
        "region",
        hour_start.alias("interval_start"),
        (col("power_mw") * duration).alias("curtailment_mwh"),
        when(reason == CONGESTION, TRANSMISSION_REASON)
        .when(reason == SURPLUS, OVERSUPPLY_REASON)
        .alias("curtailment_reason"),
    )

    hour = epoch_hour("interval_start")
    bounds_df = readings.groupBy("region").agg(
        F.min(hour).alias("first"), F.max(hour).alias("last")
    )
    hour_spine_df = explode_hours(bounds_df, "hour", col("first"), col("last"))
    zeros_df = hour_spine_df.select(
        "region", hour_start.alias("interval_start"), lit(0.0).alias("curtailment_mwh")
    )
    return reports_df.unionByName(zeros_df, allowMissingColumns=True)


def _hourly_power(readings: DataFrame, kind: Column) -> DataFrame:
    """Compute duration-weighted mean power per region, ``kind`` and hour, using the latest value for each interval.

    Deduplication, averaging and any downstream sum across kinds share a single shuffle by region and hour.
    """
    valid_df = readings.filter(col("interval_start").isNotNull())
    normalized_df = valid_df.withColumns(
        {
            "kind": kind,
            "power_mw": nan_to_null("power_mw"),
            "hour": floor_to_hour("interval_start"),
        }
    )
    keys = ["hour", "region", "kind", "interval_start"]
    order_by = ["landed_at", "power_mw", "resolution_minutes"]
    latest_df = latest_by(normalized_df.repartition("region", "hour"), keys, order_by)
    weight = when(col("power_mw").isNotNull(), greatest("resolution_minutes", lit(1)))
    weighted_mean = try_divide(F.sum(col("power_mw") * weight), F.sum(weight))
    hourly_df = latest_df.groupBy("region", "kind", "hour").agg(
        weighted_mean.alias("power_mw")
    )
    return hourly_df.withColumnRenamed("hour", "interval_start")


def _normalize_label(col_name: str) -> Column:
    return lower(trim(col_name))
