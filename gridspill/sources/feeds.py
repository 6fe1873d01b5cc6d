"""Readers for the raw feeds. Each feed is a Parquet file or directory at ``<data_dir>/<feed>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridspill.errors import NoDataError
from gridspill.functions.dates import ALL_DATES, DateRange
from gridspill.sources.schemas import FEED_SCHEMAS


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read an entire feed using its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(data_dir, feed))


def empty_feed(spark: SparkSession, feed: str) -> DataFrame:
    """Return an empty DataFrame with the feed's schema, for markets that do not provide the feed."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet()


def read_reports(
    spark: SparkSession, data_dir: str, feed: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Read a feed's daily reports within a date range. Dates without a report produce no rows."""
    return read_feed(spark, data_dir, feed).filter(dates.contains(col("report_date")))


def read_required_reports(
    spark: SparkSession, data_dir: str, feed: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Like ``read_reports``, but raise ``NoDataError`` if the date range contains no reports."""
    return require_rows(read_reports(spark, data_dir, feed, dates), feed, dates)


def require_rows(df: DataFrame, feed: str, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return ``df``, or raise ``NoDataError`` if it is empty, so that an empty feed never overwrites a valid table."""
    if df.isEmpty():
        raise NoDataError(f"feed '{feed}' has no usable report from {dates}")
    return df


def as_single_region(df: DataFrame, region: str) -> DataFrame:
    """Set ``region`` to a constant, for feeds without regions or to treat a whole system as one series."""
    return df.withColumn("region", lit(region))


def feed_path(data_dir: str, feed: str) -> str:
    """Return the path to a feed's Parquet data."""
    return f"{data_dir}/{feed}.parquet"
