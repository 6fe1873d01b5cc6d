"""Installed capacity over time, derived from the plant registry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, lower, struct, when

from gridspill.defaults import LOCAL_TIMEZONE
from gridspill.functions.clock import Zone, local_date
from gridspill.functions.dates import DateRange
from gridspill.functions.measures import nan_to_null
from gridspill.operators.timeseries import as_of_join

_CAPACITY_COLUMNS = ("capacity_mw", "solar_mw", "wind_mw")


def is_in_service(day: Column) -> Column:
    """Return whether ``day`` is between a plant's operating date (inclusive) and retirement date (exclusive)."""
    retirement_date = col("retirement_date")
    return (col("operating_date") <= day) & (
        retirement_date.isNull() | (retirement_date > day)
    )


def compute_capacity_steps(plants: DataFrame, key: str = "region") -> DataFrame:
    """Return the operating plant count and capacity per key on each ``day`` that a plant starts or retires.

    Each plant is represented by two signed deltas rather than one row per day. The deltas are summed as decimals, so
    capacity is exactly 0 once every plant has retired.
    """
    events = array(
        struct(col("operating_date").alias("day"), lit(1).alias("sign")),
        struct(col("retirement_date").alias("day"), lit(-1).alias("sign")),
    )
    delta_mw = (nan_to_null("nameplate_mw") * col("sign")).try_cast("decimal(28, 12)")
    fuel = lower("fuel_type")
    daily_deltas = (
        plants.filter(is_in_service(col("operating_date")))
        .select(key, "nameplate_mw", "fuel_type", inline(events))
        .filter(col("day").isNotNull())
        .groupBy(key, "day")
        .agg(
            F.sum("sign").alias("running_plants"),
            F.sum(delta_mw).alias("capacity_mw"),
            F.sum(when(fuel == "solar", delta_mw)).alias("solar_mw"),
            F.sum(when(fuel == "wind", delta_mw)).alias("wind_mw"),
        )
    )
    cumulative_window = Window.partitionBy(key).orderBy("day")
    return daily_deltas.select(
        key,
        "day",
        F.sum("running_plants").over(cumulative_window).alias("running_plants"),
        *(
            F.sum(name).over(cumulative_window).cast("double").alias(name)
            for name in _CAPACITY_COLUMNS
        ),
    )


def with_operating_capacity(
    df: DataFrame, plants: DataFrame, key: str = "region"
) -> DataFrame:
    """Add ``running_plants``, ``capacity_mw``, ``solar_mw`` and ``wind_mw`` as of ``day``, defaulting to 0."""
    return as_of_join(df, compute_capacity_steps(plants, key), [key], "day").fillna(
        0, ["running_plants", *_CAPACITY_COLUMNS]
    )


def daily_capacity(plants: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the operating capacity for every region in the registry and every date in the range."""
    return with_operating_capacity(
        plants.select("region")
        .distinct()
        .withColumn("day", explode(date_range.dates())),
        plants,
    )


def with_capacity(
    hourly_df: DataFrame, plants: DataFrame, zone: Zone = LOCAL_TIMEZONE
) -> DataFrame:
    """Add ``capacity_mwh``, the maximum hourly output of the region's plants in service on each row's local date."""
    capacity_df = with_operating_capacity(
        hourly_df.withColumn("day", local_date("timestamp", zone)), plants
    )
    return capacity_df.select(
        *hourly_df.columns, col("capacity_mw").alias("capacity_mwh")
    )
