"""The naive forecast and point-in-time features for the 48-hour horizon after a forecast origin."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    map_from_entries,
    max_by,
    raise_error,
    struct,
    try_divide,
    try_element_at,
    when,
)

from gridspill.defaults import HORIZON_HOURS, LOCAL_TIMEZONE
from gridspill.functions.clock import (
    Zone,
    hourly_sequence,
    is_whole_hour,
    utc_hour_of_day,
    within_hours,
)
from gridspill.functions.measures import nan_to_null
from gridspill.operators.capacity import with_capacity
from gridspill.operators.features import (
    BASELINE,
    LAG_HOURS,
    ROLLING_HOURS,
    with_calendar,
)
from gridspill.operators.selection import latest_by
from gridspill.operators.timeseries import (
    REGION_HOUR_KEY,
    fill_from_same_hour,
    join_hours,
)
from gridspill.sources.schemas import GENERATION_LOAD_MEASURES, WEATHER_MEASURES


def explode_horizon(df: DataFrame, origin: datetime) -> DataFrame:
    """Repeat each row for every ``timestamp`` in the forecast horizon."""
    return df.withColumn("timestamp", explode(hourly_sequence(origin, HORIZON_HOURS)))


def naive_forecast(curtailment: DataFrame, origin: datetime) -> DataFrame:
    """Return 48 rows of ``baseline_mwh`` and the trailing 7-day mean ``curtailed_roll_7d`` per region with history.

    The baseline is the latest total observed at the same UTC time of day, falling back to the region's mean.
    ``origin`` must be on an hour boundary.
    """
    timestamp = col("timestamp")
    total_mwh = col("total_curtailed_mwh")
    recent_mwh = when(
        timestamp >= lit(origin - timedelta(hours=ROLLING_HOURS)), total_mwh
    )
    off_hour_sentinel = -1
    hour_of_day = when(is_whole_hour(timestamp), utc_hour_of_day(timestamp)).otherwise(
        off_hour_sentinel
    )
    hourly_stats = (
        curtailment.filter(timestamp < lit(origin))
        .groupBy("region", hour_of_day.alias("hour"))
        .agg(
            max_by(total_mwh, timestamp).alias("latest"),
            F.sum(total_mwh).alias("mwh"),
            count(total_mwh).alias("rows"),
            F.sum(recent_mwh).alias("recent_mwh"),
            count(recent_mwh).alias("recent_rows"),
        )
    )
    profiles = hourly_stats.groupBy("region").agg(
        map_from_entries(collect_list(struct("hour", "latest"))).alias("last_day"),
        try_divide(F.sum("mwh"), F.sum("rows")).alias("mean"),
        try_divide(F.sum("recent_mwh"), F.sum("recent_rows")).alias(
            "curtailed_roll_7d"
        ),
    )
    baseline = coalesce(try_element_at("last_day", utc_hour_of_day(timestamp)), "mean")
    return explode_horizon(profiles, origin).select(
        *REGION_HOUR_KEY, baseline.alias("baseline_mwh"), "curtailed_roll_7d"
    )


def demand_forecast(load_forecasts: DataFrame, origin: datetime) -> DataFrame:
    """Return the latest load forecast as of ``origin`` per region and horizon hour, ignoring null and NaN values."""
    valid_df = load_forecasts.filter(
        (col("published_at") <= lit(origin))
        & within_hours(col("interval_start"), origin, HORIZON_HOURS)
        & nan_to_null("load_forecast_mw").isNotNull()
    )
    versions = valid_df.withColumnsRenamed(
        {"interval_start": "timestamp", "load_forecast_mw": "demand_mwh"}
    )
    order_by = ["published_at", "demand_mwh"]
    return latest_by(
        versions.select(*REGION_HOUR_KEY, *order_by), REGION_HOUR_KEY, order_by
    )


def build_grid_features(
    baseline: DataFrame,
    generation_load: DataFrame,
    load_forecasts: DataFrame,
    plants: DataFrame,
    origin: datetime,
    zone: Zone = LOCAL_TIMEZONE,
) -> DataFrame:
    """Add all features to the ``naive_forecast`` output except weather, which is updated continually.

    Demand comes from the grid operator's forecast. Solar, wind and missing demand are filled from the latest
    observation at the same hour of day. The 24-hour lag is only available for the first day.
    """
    demand = demand_forecast(load_forecasts, origin).drop("published_at")
    hourly_df = join_hours(baseline, demand, "left")
    hourly_df = fill_from_same_hour(
        hourly_df, generation_load, GENERATION_LOAD_MEASURES, origin
    )
    lag = when(within_hours(col("timestamp"), origin, LAG_HOURS), col("baseline_mwh"))
    return with_calendar(with_capacity(hourly_df, plants, zone), zone).withColumn(
        BASELINE, lag
    )


def with_weather(df: DataFrame, weather: DataFrame, key: str = "region") -> DataFrame:
    """Join the weather forecast on key and hour, keeping any existing values where the forecast is missing."""
    forecast = weather.select(
        key, "timestamp", struct(*WEATHER_MEASURES).alias("weather")
    )
    weather_columns = {name: col("weather")[name] for name in WEATHER_MEASURES}
    weather_columns |= {
        name: coalesce(weather_columns[name], name)
        for name in WEATHER_MEASURES
        if name in df.columns
    }
    return (
        join_hours(df, forecast, "left", [key])
        .withColumns(weather_columns)
        .drop("weather")
    )


def assert_complete_horizon(forecast: DataFrame) -> DataFrame:
    """Add a lazy check on ``forecast_mwh`` that fails reads and writes unless each region has 48 populated rows."""
    region_window = Window.partitionBy("region")
    row_count = count("*").over(region_window)
    value_count = count(nan_to_null("forecast_mwh")).over(region_window)
    is_complete = (row_count == HORIZON_HOURS) & (value_count == HORIZON_HOURS)
    error = raise_error(
        concat(
            lit(f"a forecast needs {HORIZON_HOURS} hours with values in region "),
            "region",
        )
    )
    return forecast.withColumn(
        "forecast_mwh", when(is_complete, col("forecast_mwh")).otherwise(error)
    )
