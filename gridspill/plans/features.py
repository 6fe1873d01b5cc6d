"""Feature engineering jobs that build the training datasets and their intermediate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from gridspill.defaults import CAPACITY_DATES, TEST_SPAN_HOURS
from gridspill.functions.dates import DateRange
from gridspill.operators.capacity import daily_capacity, with_capacity
from gridspill.operators.features import (
    TARGET,
    assert_complete,
    impute_features,
    get_split_cutoff,
    is_at_or_before,
    with_calendar,
    with_lags,
)
from gridspill.operators.timeseries import REGION_HOUR_KEY
from gridspill.operators.weather import average_weather, weight_weather_by_capacity
from gridspill.plans.grid_data import GridData, Source
from gridspill.session import materialize, materialize_in_small_tasks


def aligned_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Join curtailment, generation, demand and weather by region and hour, keeping only hours that have all four."""
    return GridData.of(spark, source).aligned_hours()


def calendar_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the local hour, weekday and month of every reported hour, with cyclic encodings of hour and month."""
    data = GridData.of(spark, source)
    return with_calendar(data.curtailment().select(*REGION_HOUR_KEY), zone=data.zone)


def lag_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly curtailment with its 24-hour lag and its rolling mean over the preceding seven days."""
    return with_lags(
        GridData.of(spark, source)
        .curtailment()
        .select(*REGION_HOUR_KEY, "total_curtailed_mwh")
    )


def capacity_by_date(
    spark: SparkSession, source: Source, dates: DateRange = CAPACITY_DATES
) -> DataFrame:
    """Return the operating plant count and nameplate capacity (total and by fuel) per region and date."""
    return daily_capacity(GridData.of(spark, source).plants(), dates)


def generation_load_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly solar generation, wind generation and demand with that day's operating capacity."""
    data = GridData.of(spark, source)
    return with_capacity(data.generation_load(), data.plants(), zone=data.zone)


def region_weather_average(spark: SparkSession, source: Source) -> DataFrame:
    """Average each region's hourly weather over all its points instead of using one representative point."""
    data = GridData.of(spark, source)
    return average_weather(data.weather(), data.feed("weather_points"))


def capacity_weighted_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's hourly irradiance at solar plants and wind speed at wind plants, weighted by capacity."""
    data = GridData.of(spark, source)
    weighted_weather = weight_weather_by_capacity(
        data.weather(), data.feed("weather_points"), data.plants(), zone=data.zone
    )
    return materialize_in_small_tasks(weighted_weather)


def training_frame(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 18 features and the target for hours with no missing values. Each region's first week is warm-up."""
    return assert_complete(GridData.of(spark, source).training_frame())


def training_frame_imputed(
    spark: SparkSession, source: Source, test_hours: int = TEST_SPAN_HOURS
) -> DataFrame:
    """Return the training frame with warm-up and gap rows mean-imputed. The means exclude the test period."""
    features_df = materialize(GridData.of(spark, source).feature_frame())
    return impute_features(features_df, get_split_cutoff(features_df, test_hours))


def chronological_split(
    spark: SparkSession, source: Source, test_hours: int = TEST_SPAN_HOURS
) -> DataFrame:
    """Label rows in the last ``test_hours`` of the training frame as ``test`` and all earlier rows as ``train``."""
    targets_df = materialize(
        GridData.of(spark, source).training_frame().select(*REGION_HOUR_KEY, TARGET)
    )
    split = when(
        is_at_or_before(get_split_cutoff(targets_df, test_hours)), "train"
    ).otherwise("test")
    return targets_df.select(*REGION_HOUR_KEY, split.alias("split"), TARGET)
