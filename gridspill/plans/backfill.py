"""Rebuild or extend the hourly tables over date ranges."""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, when

from gridspill.defaults import TODAY
from gridspill.errors import RunStopped
from gridspill.functions.dates import ALL_DATES, DateRange
from gridspill.functions.measures import total, sum_columns
from gridspill.operators.curtailment import hourly_curtailment, sum_by_timestamp
from gridspill.operators.generation import hourly_generation_load
from gridspill.operators.quality import stack_labelled, unreported_days
from gridspill.operators.weather import archive_requests, hourly_weather
from gridspill.plans.grid_data import GridData
from gridspill.plans.stored import (
    CURTAILMENT,
    GENERATION_LOAD,
    WEATHER,
    guard_empty_overwrite,
    store_hourly,
)
from gridspill.session import materialize, run_concurrently
from gridspill.sources.feeds import read_feed, read_reports, read_required_reports
from gridspill.sources.schemas import CURTAILMENT_MEASURES, DAILY_FEEDS
from gridspill.sources.warehouse import Warehouse, utc_week

log = logging.getLogger(__name__)

SKIPPED_DAYS = "backfill_skipped_days"
FAILED_REQUESTS = "weather_failed_requests"
MONTHLY_CURTAILMENT = "curtailment_by_report_month"

_BACKFILLED_MONTHS_KEY = "backfilled_months"


def grid_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = TODAY,
    days: int = 30,
) -> DataFrame:
    """Rebuild ``curtailment`` and ``generation_load`` from yesterday and the preceding ``days`` days.

    Dates missing for a feed and region are written to ``backfill_skipped_days``. If a feed has no data in the range,
    ``NoDataError`` is raised before any table is modified. Returns a summary of the stored rows per table and region.
    """
    warehouse = Warehouse(spark, out_dir)
    dates = DateRange.trailing(today, days)
    feeds = {
        name: read_required_reports(spark, data_dir, name, dates)
        for name in DAILY_FEEDS
    }
    if skipped_count := warehouse.write(
        SKIPPED_DAYS, unreported_days(feeds, dates)
    ).stored_rows:
        log.warning(
            "%d daily reports from %s are missing; see table %s",
            skipped_count,
            dates,
            SKIPPED_DAYS,
        )

    tables = {
        CURTAILMENT: hourly_curtailment(feeds["curtailment_reports"]),
        GENERATION_LOAD: hourly_generation_load(
            feeds["fuel_mix"], feeds["load_readings"]
        ),
    }
    run_concurrently(
        spark, lambda table: store_hourly(warehouse, table, tables[table]), list(tables)
    )
    summaries = {
        table: warehouse.read(table)
        .groupBy("region")
        .agg(*_coverage_aggregates(), total(energy_col).alias("energy_mwh"))
        for table, energy_col in (
            (CURTAILMENT, "total_curtailed_mwh"),
            (GENERATION_LOAD, "demand_mwh"),
        )
    }
    return stack_labelled("table_name", summaries)


def weather_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = TODAY,
    days: int = 365,
) -> DataFrame:
    """Rebuild ``weather`` from yesterday and the preceding ``days`` UTC days, and return a summary per point.

    A request with no successful attempt could leave a gap of months, so its point is excluded entirely and the request
    is written to ``weather_failed_requests``. Raises ``NoDataError`` rather than overwrite a stored table with no rows.
    """
    warehouse = Warehouse(spark, out_dir)
    dates = DateRange.trailing(today, days)
    validated = materialize(GridData(spark, data_dir).judged_archive().drop("body"))
    requests = archive_requests(validated, dates)
    if failed_count := warehouse.write(
        FAILED_REQUESTS, requests.filter("failed").drop("failed")
    ).stored_rows:
        log.warning(
            "%d weather requests failed; see table %s", failed_count, FAILED_REQUESTS
        )

    points = requests.groupBy("point_id").agg(
        count_if("failed").alias("failed_requests")
    )
    has_no_failures = col("failed_requests") == 0
    weather = hourly_weather(validated, dates).join(
        points.filter(has_no_failures), "point_id", "left_semi"
    )
    guard_empty_overwrite(warehouse, WEATHER, weather)
    coverage = (
        store_hourly(warehouse, WEATHER, weather)
        .groupBy("point_id")
        .agg(*_coverage_aggregates())
    )
    statuses = points.select(
        "point_id",
        when(has_no_failures, "stored").otherwise("failed").alias("status"),
        "failed_requests",
    )
    return statuses.join(coverage, "point_id", "left").fillna({"row_count": 0})


def curtailment_append(
    spark: SparkSession, data_dir: str, out_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Append hourly rows for a range of report dates to ``curtailment``, and return the full table.

    This is not idempotent: existing rows are not checked, so appending a day twice duplicates it. Use
    ``follow_curtailment`` to keep the table current without duplicates.
    """
    hourly = hourly_curtailment(
        read_reports(spark, data_dir, "curtailment_reports", dates)
    )
    return store_hourly(Warehouse(spark, out_dir), CURTAILMENT, hourly, mode="append")


def backfill_by_month(
    warehouse: Warehouse,
    reports: DataFrame,
    should_stop: Callable[[], bool] = lambda: False,
) -> list[date]:
    """Backfill hourly curtailment one report month at a time, and return the months written by this run.

    Each month's rows and progress marker are committed atomically, so an interrupted run can always be resumed.
    ``should_stop`` is called just before each commit; if true, the month is discarded and ``RunStopped`` is raised.
    """

    def aggregate_hourly(month_reports: DataFrame) -> DataFrame:
        return hourly_curtailment(
            month_reports.withColumn("month", month_start), ["region", "month"]
        )

    def raise_if_stop_requested(month: date) -> None:
        if should_stop():
            raise RunStopped(f"stopped while storing the reports of {month:%B %Y}")

    month_start = trunc("report_date", "month")
    completed_months = warehouse.progress(MONTHLY_CURTAILMENT)
    report_months = reports.select(month_start).distinct().collect()
    pending_months = sorted(
        month for (month,) in report_months if str(month) not in completed_months
    )
    for month in pending_months:
        dates = DateRange(
            month, (month + timedelta(days=31)).replace(day=1) - timedelta(days=1)
        )
        hourly = aggregate_hourly(reports.filter(dates.contains(col("report_date"))))
        progress_marker = {str(month): "done"}
        warehouse.append(
            MONTHLY_CURTAILMENT,
            hourly,
            progress=progress_marker,
            before_publish=partial(raise_if_stop_requested, month),
        )
    if not warehouse.exists(MONTHLY_CURTAILMENT):
        warehouse.append(MONTHLY_CURTAILMENT, aggregate_hourly(reports))
    return pending_months


def curtailment_backfill_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill all curtailment by month, resuming any earlier run, and return totals per region and month.

    The ``curtailment`` table is replaced only after every month is written; until then readers see the old version.
    """
    warehouse = Warehouse(spark, out_dir)
    backfill_by_month(warehouse, read_feed(spark, data_dir, "curtailment_reports"))
    completed_months = sorted(warehouse.progress(MONTHLY_CURTAILMENT))
    if (
        completed_months
        and warehouse.progress(CURTAILMENT).get(_BACKFILLED_MONTHS_KEY)
        != completed_months
    ):
        hourly = sum_by_timestamp(warehouse.read(MONTHLY_CURTAILMENT))
        warehouse.replace(
            CURTAILMENT, hourly, utc_week(), {_BACKFILLED_MONTHS_KEY: completed_months}
        )
    grouped_by_month = warehouse.read(MONTHLY_CURTAILMENT).groupBy("region", "month")
    return grouped_by_month.agg(
        count("*").alias("row_count"), *sum_columns(*CURTAILMENT_MEASURES)
    )


def _coverage_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ]
