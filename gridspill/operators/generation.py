"""Resample fuel-mix and load readings of any frequency into gap-free hourly tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from gridspill.functions.clock import floor_to_hour
from gridspill.functions.measures import nan_to_null
from gridspill.operators.timeseries import REGION_KEY, fill_missing_hours, hourly_means
from gridspill.sources.schemas import FUELS, GENERATION_LOAD_MEASURES

# Maps each hourly energy measure to the power column it is averaged from.
POWER_COLUMNS = dict(
    zip(GENERATION_LOAD_MEASURES, ("solar_mw", "wind_mw", "load_mw"), strict=True)
)


def hourly_fuel_mix(fuel_mix: DataFrame, keys: Sequence[str] = REGION_KEY) -> DataFrame:
    """Return hourly energy per fuel from each series' first reading to its last. Hours without readings are null."""
    hourly_df = hourly_means(
        fuel_mix, {f"{fuel}_mw": f"{fuel}_mwh" for fuel in FUELS}, keys
    )
    return fill_missing_hours(hourly_df, keys).fillna({"readings": 0})


def hourly_generation_load(
    fuel_mix: DataFrame, load: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Return hourly solar, wind and demand over the time range both feeds cover. Hours without readings are null."""
    return generation_load_from_aggregates(
        aggregate_readings(union_readings(fuel_mix, load, keys), keys), keys
    )


def union_readings(
    fuel_mix: DataFrame, load: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Union both feeds, batch or streaming, so that one aggregation replaces two aggregations and a join."""
    fuel_df = fuel_mix.select(
        *keys, "interval_start", lit(True).alias("is_fuel"), "solar_mw", "wind_mw"
    )
    load_df = load.select(
        *keys, "interval_start", lit(False).alias("is_fuel"), "load_mw"
    )
    return fuel_df.unionByName(load_df, allowMissingColumns=True).filter(
        col("interval_start").isNotNull()
    )


def aggregate_readings(
    readings: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Compute hourly row counts per feed, and sums and counts per measure. Unlike means, these are additive."""
    agg_exprs = []
    for power_col in POWER_COLUMNS.values():
        agg_exprs += [
            F.sum(nan_to_null(power_col)).alias(f"{power_col}_sum"),
            count(nan_to_null(power_col)).alias(f"{power_col}_count"),
        ]
    return readings.groupBy(
        *keys, floor_to_hour("interval_start").alias("timestamp")
    ).agg(
        count_if("is_fuel").alias("fuel_rows"),
        count_if(~col("is_fuel")).alias("load_rows"),
        *agg_exprs,
    )


def merge_reading_aggregates(
    aggregates: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Merge ``aggregate_readings`` results from different batches by key and hour."""
    value_columns = [
        name for name in aggregates.columns if name not in (*keys, "timestamp")
    ]
    return aggregates.groupBy(*keys, "timestamp").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )


def generation_load_from_aggregates(
    aggregates: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Build the hourly generation and demand table from the output of ``aggregate_readings``."""
    mean_exprs = [
        try_divide(f"{power_col}_sum", f"{power_col}_count").alias(energy_col)
        for energy_col, power_col in POWER_COLUMNS.items()
    ]
    hourly_df = aggregates.select(
        *keys, "timestamp", *mean_exprs, "fuel_rows", "load_rows"
    )
    filled_df = fill_missing_hours(
        hourly_df, keys, spans=[col("fuel_rows") > 0, col("load_rows") > 0]
    )
    return filled_df.drop("fuel_rows", "load_rows")
