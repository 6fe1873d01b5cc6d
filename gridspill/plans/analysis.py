"""Exploratory analysis of historical data: datasets for the heatmap, the cause series and other plots."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridspill.defaults import SYSTEM_LABEL, TODAY
from gridspill.functions.impact import DEFAULT_IMPACT, ImpactFactors
from gridspill.operators import history, signal
from gridspill.operators.curtailment import grid_curtailment, sum_by_timestamp
from gridspill.operators.features import MEASURED_FEATURES, TARGET
from gridspill.operators.timeseries import REGION_HOUR_KEY
from gridspill.plans.grid_data import GridData, Source
from gridspill.session import (
    materialize,
    materialize_by_series,
    run_concurrently,
    small_tasks,
)
from gridspill.sources.feeds import as_single_region
from gridspill.sources.schemas import CURTAILMENT_MEASURES
from gridspill.sources.warehouse import Warehouse

HEATMAP_PLOT = "plot_heatmap"
CAUSE_SERIES_PLOT = "plot_cause_series"
SCATTER_PLOT = "plot_irradiance_scatter"


def go_no_go_check(
    spark: SparkSession, source: Source, out_dir: str | None = None, today: date = TODAY
) -> DataFrame:
    """Assess whether each region's data is ready for modelling, and write the tables for three supporting plots."""
    warehouse = Warehouse(spark, out_dir)
    data = GridData.of(spark, source)
    data = replace(data, stored_curtailment=materialize(data.curtailment()))
    plot_tables = {
        HEATMAP_PLOT: history.heatmap(data.curtailment(), today, zone=data.zone),
        CAUSE_SERIES_PLOT: history.causes_by_period(data.curtailment(), zone=data.zone),
        SCATTER_PLOT: data.aligned_hours().select(
            *REGION_HOUR_KEY, signal.IRRADIANCE, *CURTAILMENT_MEASURES
        ),
    }
    run_concurrently(
        spark,
        lambda name: warehouse.replace(name, plot_tables[name]),
        list(plot_tables),
    )
    return signal.assess_modelling_readiness(
        warehouse.read(SCATTER_PLOT), data.regions(), zone=data.zone
    )


def history_heatmap(
    spark: SparkSession,
    source: Source,
    today: date = TODAY,
    days: int = history.HEATMAP_DAYS,
) -> DataFrame:
    """Return each region's curtailment as a dense grid of local date by hour, for ``days`` days ending yesterday."""
    data = GridData.of(spark, source)
    return history.heatmap(data.curtailed_amounts(), today, days, zone=data.zone)


def cause_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return transmission and oversupply curtailment per region, by day, week and month."""
    data = GridData.of(spark, source)
    return history.causes_by_period(data.curtailment(), zone=data.zone)


def daily_peak_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's peak curtailment hour and its cause."""
    data = GridData.of(spark, source)
    return history.daily_peaks(data.curtailment(), zone=data.zone)


def grid_totals(
    spark: SparkSession, source: Source, unassigned: str = "UNASSIGNED"
) -> DataFrame:
    """Sum hourly curtailment per grid. Regions without a grid are grouped under the label ``unassigned``."""
    data = GridData.of(spark, source)
    return grid_curtailment(data.curtailment(), data.regions(), unassigned)


def system_curtailment(
    spark: SparkSession, source: Source, label: str = SYSTEM_LABEL
) -> DataFrame:
    """Sum all curtailment in the feed into one hourly series, for a grid operator that is not split into zones."""
    return sum_by_timestamp(
        as_single_region(GridData.of(spark, source).curtailed_amounts(), label)
    )


def irradiance_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Return the correlation and least-squares fit of curtailment against irradiance for each region."""
    return signal.fit_irradiance_regression(GridData.of(spark, source).aligned_hours())


def irradiance_bins(
    spark: SparkSession, source: Source, bin_width: int = 100
) -> DataFrame:
    """Return the amount and probability of curtailment by irradiance, in bins of ``bin_width`` W/m^2."""
    return signal.curtailment_by_irradiance(
        GridData.of(spark, source).aligned_hours(), bin_width
    )


def scatter_sample(
    spark: SparkSession, source: Source, size: int = 200, seed: int = 0
) -> DataFrame:
    """Return an unbiased, reproducible sample of each region's hours for plotting curtailment against irradiance."""
    return signal.sample_hours(GridData.of(spark, source).aligned_hours(), size, seed)


def feature_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's correlations among measured features and the target, to show relevance and redundancy.

    A region's three series are joined in the task that holds them. The result is materialized to keep that task small
    and defer the aggregation to a later stage.
    """
    training_df = GridData.of(spark, source).training_frame()
    with small_tasks(training_df):
        features_df = materialize_by_series(
            training_df.select("region", *MEASURED_FEATURES, TARGET)
        )
    return signal.correlation_matrix(features_df)


def net_load_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's typical daily profile of net load (demand minus solar and wind) and curtailment."""
    data = GridData.of(spark, source)
    return history.typical_net_load(
        data.generation_load(), data.curtailment(), zone=data.zone
    )


def evening_ramp(
    spark: SparkSession,
    source: Source,
    midday: tuple[int, int] = history.MIDDAY,
    evening: tuple[int, int] = history.EVENING,
) -> DataFrame:
    """Return each day's midday minimum and evening peak of net load, showing when to charge and discharge storage."""
    data = GridData.of(spark, source)
    return history.daily_ramps(data.generation_load(), midday, evening, zone=data.zone)


def curtailment_rate_by_fuel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the curtailed share of potential solar output and of potential wind output, per region and month."""
    data = GridData.of(spark, source)
    return history.monthly_curtailment_rates(
        data.reports(), data.feed("fuel_mix"), zone=data.zone
    )


def curtailment_impact(
    spark: SparkSession, source: Source, impact: ImpactFactors = DEFAULT_IMPACT
) -> DataFrame:
    """Return each grid's monthly curtailed energy as equivalent homes powered, cars charged and carbon avoided."""
    data = GridData.of(spark, source)
    return history.monthly_impact(
        data.curtailed_amounts(), data.regions(), impact, zone=data.zone
    )
