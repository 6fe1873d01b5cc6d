"""Aggregate raw curtailment reports into the hourly table, and roll regions up to grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from gridspill.functions.causes import OVERSUPPLY, TRANSMISSION, cause_from_reason
from gridspill.functions.measures import nan_to_null, sum_columns
from gridspill.operators.timeseries import REGION_KEY
from gridspill.sources.schemas import CURTAILMENT_MEASURES


def split_by_cause(reports: DataFrame, keys: Sequence[str] = REGION_KEY) -> DataFrame:
    """Map report rows to the hourly table's schema. Rows with an unknown reason count only towards the total."""
    amount = nan_to_null("curtailment_mwh")
    # Most rows report 0, so skip parsing their reason.
    cause = when(amount != 0, cause_from_reason())
    return reports.select(
        *keys,
        col("interval_start").alias("timestamp"),
        amount.alias("total_curtailed_mwh"),
        when(cause == TRANSMISSION, amount).alias("transmission_mwh"),
        when(cause == OVERSUPPLY, amount).alias("oversupply_mwh"),
    )


def extract_curtailment_amounts(
    reports: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Return the hourly table's unaggregated input rows. Coarser aggregations use these to skip the hourly shuffle."""
    return split_by_cause(reports.filter(col("interval_start").isNotNull()), keys)


def sum_by_timestamp(amounts: DataFrame, keys: Sequence[str] = REGION_KEY) -> DataFrame:
    """Sum rows or partial aggregates by key and timestamp. An all-null measure sums to 0."""
    return amounts.groupBy(*keys, "timestamp").agg(*sum_columns(*CURTAILMENT_MEASURES))


def hourly_curtailment(
    reports: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Return curtailed energy per key and exact interval start, in total and by cause.

    Rows are not deduplicated, since two plants can report identical values. Unreported hours are omitted.
    """
    return sum_by_timestamp(extract_curtailment_amounts(reports, keys), keys)


def with_grid(df: DataFrame, regions: DataFrame, how: str = "inner") -> DataFrame:
    """Add each region's ``grid``. The regions table grows with the data, so the join strategy is left to Spark."""
    return df.join(regions.select("region", "grid"), "region", how)


def grid_curtailment(
    curtailment: DataFrame, regions: DataFrame, default_grid: str = "UNASSIGNED"
) -> DataFrame:
    """Sum curtailment and count reporting regions per grid and hour. Regions without a grid use ``default_grid``."""
    return (
        with_grid(curtailment, regions, "left")
        .groupBy(coalesce("grid", lit(default_grid)).alias("grid"), "timestamp")
        .agg(count("*").alias("reporting_regions"), *sum_columns(*CURTAILMENT_MEASURES))
    )
