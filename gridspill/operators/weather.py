"""Transform validated weather responses into hourly weather per point and per region."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    date_add,
    datediff,
    lit,
    lower,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from gridspill.defaults import HORIZON_HOURS, LOCAL_TIMEZONE
from gridspill.functions.clock import local_date, utc_date, utc_midnight, within_hours
from gridspill.functions.dates import ALL_DATES, DateRange
from gridspill.functions.geo import has_coordinates
from gridspill.functions.measures import nan_to_null, total
from gridspill.operators.capacity import with_operating_capacity
from gridspill.operators.selection import latest_by
from gridspill.operators.spatial import find_nearest_site
from gridspill.operators.timeseries import join_hours
from gridspill.sources.schemas import WEATHER_MEASURES
from gridspill.sources.verdicts import OK
from gridspill.sources.weather_payloads import ARCHIVE, FORECAST, explode_readings

# Deduplication order for responses: the latest fetch wins, with ties broken by the highest payload id.
FETCH_ORDER = ("fetched_at", "payload_id")

_LEAD_DAYS = HORIZON_HOURS // 24


def extract_archive_readings(validated: DataFrame, key: str = "point_id") -> DataFrame:
    """Return all readings from valid archive responses, with the ordering columns needed to deduplicate overlaps."""
    return explode_readings(
        validated.filter(col("endpoint") == ARCHIVE), key, *FETCH_ORDER
    )


def keep_latest_readings(readings: DataFrame, key: str = "point_id") -> DataFrame:
    """Keep the entire latest row per key and timestamp, including nulls. Safe to apply incrementally."""
    return latest_by(readings, [key, "timestamp"], [*FETCH_ORDER, "position"])


def hourly_weather(
    validated: DataFrame, dates: DateRange = ALL_DATES, key: str = "point_id"
) -> DataFrame:
    """Return observed weather per key and timestamp within a range of UTC dates. Gaps are not filled."""
    readings = extract_archive_readings(validated, key).filter(
        dates.contains(utc_date("timestamp"))
    )
    return keep_latest_readings(readings, key).select(
        key, "timestamp", *WEATHER_MEASURES
    )


def filter_forecasts_by_start_date(payloads: DataFrame, today: date) -> DataFrame:
    """Return the forecast responses that start on ``today``. Accepts raw or validated payloads."""
    return payloads.filter(
        (col("endpoint") == FORECAST) & (col("start_date") == lit(today))
    )


def keep_latest_forecasts(validated: DataFrame) -> DataFrame:
    """Keep the latest valid forecast per point and start date. Missing hours are not filled from older responses."""
    valid_forecasts = validated.filter(
        (col("endpoint") == FORECAST) & (col("status") == OK)
    )
    candidates = valid_forecasts.select(
        "point_id", "start_date", *FETCH_ORDER, "hourly"
    )
    return latest_by(candidates, ["point_id", "start_date"], FETCH_ORDER)


def extract_forecast_readings(forecasts: DataFrame, *keys: str) -> DataFrame:
    """Explode forecast responses (one per ``keys``) into readings, keeping the last entry for a duplicate timestamp."""
    return latest_by(
        explode_readings(forecasts, *keys), [*keys, "timestamp"], ["position"]
    ).drop("position")


def weather_forecast(validated: DataFrame, today: date) -> DataFrame:
    """Return each point's latest forecast for two full UTC days from ``today``, in the weather table's schema."""
    readings = extract_forecast_readings(
        keep_latest_forecasts(filter_forecasts_by_start_date(validated, today)),
        "point_id",
        "start_date",
    )
    horizon_readings = readings.filter(
        within_hours(col("timestamp"), utc_midnight(today), HORIZON_HOURS)
    )
    return horizon_readings.drop("start_date")


def archive_requests(validated: DataFrame, dates: DateRange) -> DataFrame:
    """Return the distinct archive requests that overlap ``dates``, flagged as ``failed`` if no attempt succeeded."""
    is_overlapping_archive = (col("endpoint") == ARCHIVE) & dates.overlaps(
        col("start_date"), col("end_date")
    )
    return (
        validated.filter(is_overlapping_archive)
        .groupBy("point_id", "start_date", "end_date")
        .agg(
            bool_and(col("status") != OK).alias("failed"),
            max_by("status", struct(*FETCH_ORDER)).alias("last_status"),
        )
    )


def representative_weather(weather: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the hourly rows or whole responses of each region's representative point, keyed by region."""
    return (
        regions.select("region", "point_id").join(weather, "point_id").drop("point_id")
    )


def average_weather(weather: DataFrame, points: DataFrame) -> DataFrame:
    """Return the unweighted mean weather per region and timestamp, over the points that have a row."""
    return (
        weather.join(points.select("point_id", "region"), "point_id")
        .groupBy("region", "timestamp")
        .agg(
            count("*").alias("points"),
            *(avg(name).alias(name) for name in WEATHER_MEASURES)
        )
    )


def weight_weather_by_capacity(
    weather: DataFrame, points: DataFrame, plants: DataFrame, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return each region's irradiance and wind speed, weighted by operating solar and wind nameplate capacity.

    Each plant uses the nearest weather point in its region. Capacity is pre-aggregated per point, so the join does not
    fan out to one row per hour and plant.
    """
    eligible_plants = plants.filter(
        (nan_to_null("nameplate_mw") > 0)
        & has_coordinates()
        & lower("fuel_type").isin("solar", "wind")
    )
    matched_plants = eligible_plants.join(
        find_nearest_site(eligible_plants, "plant_id", points, "point_id"), "plant_id"
    )
    hourly = weather.join(points.select("point_id", "region"), "point_id")
    hourly = with_operating_capacity(
        hourly.withColumn("day", local_date("timestamp", zone)),
        matched_plants,
        key="point_id",
    )

    aggregates = []
    for measure, capacity_col in (
        ("irradiance_w_m2", "solar_mw"),
        ("wind_speed_ms", "wind_mw"),
    ):
        total_weight = total(when(col(measure).isNotNull(), col(capacity_col)))
        weighted_mean = try_divide(
            F.sum(col(measure) * col(capacity_col)), total_weight
        )
        aggregates += [weighted_mean.alias(measure), total_weight.alias(capacity_col)]
    return hourly.groupBy("region", "timestamp").agg(*aggregates)


def forecast_dates(payloads: DataFrame) -> DateRange:
    """Return the UTC date range covered by the forecast responses, without reading their bodies."""
    forecasts = payloads.filter(col("endpoint") == FORECAST)
    return DateRange(
        *forecasts.agg(
            F.min("start_date"), date_add(F.max("start_date"), _LEAD_DAYS - 1)
        ).first()
    )


def forecast_skill(
    validated: DataFrame, weather: DataFrame, points: DataFrame
) -> DataFrame:
    """Return the MAE and RMSE of each day's latest forecast against observations, per region, variable and lead day."""
    lead_day = datediff(utc_date("timestamp"), "start_date") + 1
    forecasts = extract_forecast_readings(
        keep_latest_forecasts(validated), "point_id", "start_date"
    ).withColumn("lead_day", lead_day)
    observed = weather.select(
        "point_id", "timestamp", struct(*WEATHER_MEASURES).alias("observed")
    )
    errors = (
        join_hours(
            forecasts.filter(col("lead_day").between(1, _LEAD_DAYS)),
            observed,
            keys=["point_id"],
        )
        .join(points.select("point_id", "region"), "point_id")
        .withColumns(
            {name: col(name) - col("observed")[name] for name in WEATHER_MEASURES}
        )
        .unpivot(["region", "lead_day"], list(WEATHER_MEASURES), "variable", "error")
    )
    error = col("error")
    return (
        errors.filter(error.isNotNull())
        .groupBy("region", "variable", "lead_day")
        .agg(
            count("*").alias("pairs"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
