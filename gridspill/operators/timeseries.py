"""Operators on keyed time series. With no keys, all rows are treated as a single series."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from gridspill.functions.clock import (
    epoch_hour,
    floor_to_hour,
    epoch_hour_to_timestamp,
    add_hours,
    utc_hour_of_day,
)
from gridspill.functions.measures import nan_to_null

REGION_KEY = ("region",)
REGION_HOUR_KEY = ["region", "timestamp"]

_HOURS_PER_WEEK = 168


def hourly_means(
    readings: DataFrame,
    measures: Mapping[str, str],
    keys: Sequence[str] = REGION_KEY,
    time_col: str = "interval_start",
) -> DataFrame:
    """Return the reading count and the unweighted mean of each measure, per key and UTC hour with readings.

    ``measures`` maps input to output column names. Mean power over an hour equals energy, so MW become MWh at any
    sampling interval.
    """
    means = [
        avg(nan_to_null(input_col)).alias(output_col)
        for input_col, output_col in measures.items()
    ]
    return (
        readings.filter(col(time_col).isNotNull())
        .groupBy(*keys, floor_to_hour(time_col).alias("timestamp"))
        .agg(count("*").alias("readings"), *means)
    )


def explode_hours(
    df: DataFrame, hour_col: str, first_hour: Column, last_hour: Column
) -> DataFrame:
    """Repeat each row for every hour number from ``first_hour`` to ``last_hour`` inclusive, dropping empty ranges.

    The range is exploded by week and then by hour, so an outlier year cannot build an array of millions of elements.
    """
    weeks = df.filter(first_hour <= last_hour).withColumn(
        hour_col, explode_outer(sequence(first_hour, last_hour, lit(_HOURS_PER_WEEK)))
    )
    return weeks.withColumn(
        hour_col,
        explode_outer(
            sequence(hour_col, least(col(hour_col) + _HOURS_PER_WEEK - 1, last_hour))
        ),
    )


def fill_missing_hours(
    hourly: DataFrame, keys: Sequence[str] = REGION_KEY, spans: Sequence[Column] = ()
) -> DataFrame:
    """Add a row with null values for every missing hour between the first and last hour of each series.

    Each condition in ``spans`` trims the series to the range from its first to its last matching row. Each row is
    exploded into the hours up to the next row, which avoids building and joining a calendar table.
    """
    value_cols = [name for name in hourly.columns if name not in (*keys, "timestamp")]
    hour = epoch_hour("timestamp")
    ordered_window = Window.partitionBy(*keys).orderBy("timestamp")
    series_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    first_hour = hour
    last_hour = coalesce(lead(hour).over(ordered_window) - 1, hour)
    has_all_spans = lit(True)
    for condition in spans:
        span_start = F.min(when(condition, hour)).over(series_window)
        span_end = F.max(when(condition, hour)).over(series_window)
        first_hour = greatest(first_hour, span_start)
        last_hour = least(last_hour, span_end)
        has_all_spans = has_all_spans & span_start.isNotNull()

    hour_ranges = hourly.withColumns(
        {"first_hour": when(has_all_spans, first_hour), "last_hour": last_hour}
    )
    filled = explode_hours(
        hour_ranges, "filled_hour", col("first_hour"), col("last_hour")
    )
    is_original_hour = col("filled_hour") == hour
    return filled.select(
        *keys,
        epoch_hour_to_timestamp(col("filled_hour")).alias("timestamp"),
        *(when(is_original_hour, col(name)).alias(name) for name in value_cols),
    )


def join_hours(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Join two series on their keys and timestamp, forcing a sort-merge join.

    Spark estimates sizes from compressed bytes and cannot tell how many rows a response or a gap explodes into, so
    without the hint it would broadcast tables with millions of rows.
    """
    return left.join(right.hint("merge"), [*keys, "timestamp"], how)


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before ``on``; unmatched rows get nulls.

    Both sides are unioned and sorted, and right values are forward-filled, so each left row has at most one match.
    """
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    unioned = left.unionByName(
        right.select(*keys, on, struct(*value_cols).alias("step")),
        allowMissingColumns=True,
    )
    is_left_row = col("step").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(on, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = unioned.withColumn(
        "in_force", last("step", ignorenulls=True).over(fill_window)
    )
    return filled.filter(is_left_row).select(*left.columns, "in_force.*")


def find_consecutive_runs(
    hourly: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive hours: ``start``, exclusive ``end``, ``hours`` and aggregates."""
    run_id = epoch_hour("timestamp") - row_number().over(
        Window.partitionBy(*keys).orderBy("timestamp")
    )
    return (
        hourly.withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            F.min("timestamp").alias("start"),
            add_hours(F.max("timestamp"), 1).alias("end"),
            count("*").cast("int").alias("hours"),
            *aggregates,
        )
        .drop("run")
    )


def latest_by_hour_of_day(
    history: DataFrame,
    measures: Sequence[str],
    origin: datetime,
    keys: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Return the latest ``timestamp`` and latest non-null measure values before ``origin``, per key and ``utc_hour``.

    ``fill_from_same_hour`` produces the same result from these 24 rows per series as from the full history.
    """
    latest_values = [
        max_by(name, when(col(name).isNotNull(), col("timestamp"))).alias(name)
        for name in measures
    ]
    return (
        history.filter(col("timestamp") < lit(origin))
        .groupBy(*keys, utc_hour_of_day("timestamp").alias("utc_hour"))
        .agg(*latest_values, F.max("timestamp").alias("timestamp"))
    )


def fill_from_same_hour(
    future_hours: DataFrame,
    history: DataFrame,
    measures: Sequence[str],
    origin: datetime,
    keys: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Fill null or missing measures with their latest value before ``origin`` at the same UTC hour of day."""
    hour_of_day = utc_hour_of_day("timestamp")
    latest_by_hour = latest_by_hour_of_day(history, measures, origin, keys)
    lookup = latest_by_hour.select(*keys, "utc_hour", struct(*measures).alias("latest"))
    joined = future_hours.withColumn("utc_hour", hour_of_day).join(
        lookup.hint("merge"), [*keys, "utc_hour"], "left"
    )
    fill_exprs = {name: col("latest")[name] for name in measures}
    fill_exprs |= {
        name: coalesce(name, fill_exprs[name])
        for name in measures
        if name in future_hours.columns
    }
    return joined.withColumns(fill_exprs).drop("utc_hour", "latest")
