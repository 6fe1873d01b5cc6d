"""Data-quality reports on the raw feeds and the hourly tables."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from gridspill.defaults import TODAY
from gridspill.functions.clock import utc_date, utc_midnight
from gridspill.operators import quality
from gridspill.operators.capacity import with_capacity
from gridspill.operators.horizon import demand_forecast
from gridspill.operators.weather import forecast_dates, forecast_skill, weather_forecast
from gridspill.plans.grid_data import GridData, Source
from gridspill.plans.stored import SERIES_KEY, read_hourly
from gridspill.session import materialize_in_small_tasks
from gridspill.sources.schemas import DAILY_FEEDS
from gridspill.sources.warehouse import Warehouse
from gridspill.sources.weather_payloads import extract_declared_units

# Target rows per task from each table. Spark sizes tasks by compressed bytes, and timestamps compress so well that a
# single task would otherwise sort millions of rows.
_HOURS_PER_TASK = 250_000


def stored_hour_continuity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Find missing, duplicate, off-hour and empty hours in the three hourly tables of a warehouse."""
    warehouse = Warehouse(spark, out_dir)
    max_row_count = max(warehouse.read(table).count() for table in SERIES_KEY)
    num_tasks = max(
        ceil(max_row_count / _HOURS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return quality.hourly_table_findings(
        *(read_hourly(warehouse, table) for table in SERIES_KEY), tasks=num_tasks
    )


def table_alignment(spark: SparkSession, source: Source) -> DataFrame:
    """Find the hours that an inner join of the three hourly tables would drop, and which tables contain them."""
    data = GridData.of(spark, source)
    tables = data.curtailment(), data.generation_load(), data.regional_weather()
    return materialize_in_small_tasks(quality.unaligned_hours(*tables))


def split_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check, per region and month, whether the reports include causes and how much energy is unattributed."""
    data = GridData.of(spark, source)
    return quality.cause_split_by_month(data.curtailed_amounts(), zone=data.zone)


def forecast_coverage_check(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Check each region's 48-hour weather and demand coverage before forecasting, and report its first gap, if any."""
    data = GridData.of(spark, source)
    origin = utc_midnight(today)
    weather = weather_forecast(data.judged_payloads(), today)
    demand = demand_forecast(data.feed("load_forecasts"), origin)
    return quality.forecast_coverage(data.regions(), weather, demand, origin)


def feed_history_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the history length, completeness and arrival latency of each daily feed, per region."""
    data = GridData.of(spark, source)
    return quality.feed_history(
        {name: data.feed(name) for name in DAILY_FEEDS}, zone=data.zone
    )


def report_category_profile(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct type, reason and fuel labels in the curtailment feed, with the total energy for each."""
    return quality.report_labels(GridData.of(spark, source).reports())


def repeated_report_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find the daily reports whose duplicate rows inflate the curtailment totals, and by how much."""
    return materialize_in_small_tasks(
        quality.inflated_reports(GridData.of(spark, source).reports())
    )


def weather_unit_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the units declared in weather responses. Ingestion assumes wind in km/h, so other units need review."""
    validated = GridData.of(spark, source).judged_payloads()
    return quality.unit_usage(
        extract_declared_units(validated, "endpoint", "payload_id", "point_id")
    )


def capacity_peak_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's peak renewable output with registered capacity to detect gaps in the plant registry."""
    data = GridData.of(spark, source)
    hourly_df = with_capacity(data.generation_load(), data.plants(), zone=data.zone)
    return quality.output_against_capacity(hourly_df, zone=data.zone)


def weather_forecast_skill(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the error of the weather forecasts used in serving against the observed weather used in training."""
    data = GridData.of(spark, source)
    observed = data.weather().filter(
        forecast_dates(data.feed("weather_payloads")).contains(utc_date("timestamp"))
    )
    return forecast_skill(data.judged_payloads(), observed, data.feed("weather_points"))
