"""Forecasts and charging recommendations for the 48 hours from 00:00 UTC on the business date."""

from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridspill.defaults import LOCAL_TIMEZONE, HISTORICAL_ORIGIN_DATES, TODAY
from gridspill.functions.clock import utc_date, utc_midnight
from gridspill.functions.dates import DateRange
from gridspill.functions.impact import DEFAULT_IMPACT, ImpactFactors
from gridspill.models.evaluation import horizon_errors
from gridspill.models.forecaster import (
    FORECAST_MWH,
    FULL_BOOSTING,
    Boosting,
    Forecaster,
    fit_forecaster,
    load_forecaster,
    require_forecaster,
    save_forecaster,
    score_horizon,
)
from gridspill.operators.charging import (
    THRESHOLD_SHARE,
    action_cards,
    action_cards_with_curve,
    backtest_windows,
    ranked_windows,
)
from gridspill.operators.features import FEATURES, with_lags
from gridspill.operators.horizon import (
    assert_complete_horizon,
    demand_forecast,
    naive_forecast,
    with_weather,
)
from gridspill.operators.point_in_time import past_horizons
from gridspill.operators.timeseries import REGION_HOUR_KEY, fill_from_same_hour
from gridspill.plans.grid_data import GridData, Source
from gridspill.session import (
    materialize,
    materialize_by_series,
    run_concurrently,
    small_tasks,
)
from gridspill.sources.schemas import WEATHER_MEASURES
from gridspill.sources.warehouse import Warehouse

SERVING_MODEL = "serving_model"
FORECAST_ARCHIVE = "curtailment_forecasts"


def baseline_forecast_48h(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return the naive forecast, which repeats each region's last observed day over 48 hours."""
    forecast = naive_forecast(
        GridData.of(spark, source).curtailment(), utc_midnight(today)
    )
    return forecast.select(*REGION_HOUR_KEY, "baseline_mwh")


def load_forecast_as_of(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return the latest demand forecast for each horizon hour, as published by the start of ``today``."""
    return demand_forecast(
        GridData.of(spark, source).feed("load_forecasts"), utc_midnight(today)
    )


def horizon_frame(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Build the 18 model features for the horizon from forecasts and past observations. Unknown values are null."""
    data = GridData.of(spark, source)
    return with_weather(
        data.outlook(today), data.regional_weather_forecast(today)
    ).select(*REGION_HOUR_KEY, *FEATURES)


def point_in_time_frame(
    spark: SparkSession,
    data_dir: str,
    origins: DateRange = HISTORICAL_ORIGIN_DATES,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Build the features and baseline for each historical origin, using only the data available at that origin."""
    feed_names = (
        "curtailment_reports",
        "fuel_mix",
        "load_readings",
        "load_forecasts",
        "forecast_history",
        "plants",
    )
    inputs = [GridData(spark, data_dir).feed(name) for name in feed_names]
    with small_tasks(*inputs):
        return materialize_by_series(past_horizons(*inputs, origins, zone))


def curtailment_forecast_48h(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    today: date = TODAY,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Fit a model on all hours before ``today`` and return each region's curtailment forecast and baseline.

    The forecast is written to ``curtailment_forecasts``, overwriting any forecast with the same origin.
    """
    warehouse = Warehouse(spark, out_dir)
    data = GridData.of(spark, source).materialized()
    fit_serving_model(
        warehouse, materialize_by_series(data.training_frame()), today, boosting
    )
    return serve_saved_model(spark, data, warehouse.root, warehouse.root, today).drop(
        "origin", "trained_until"
    )


def serve_saved_model(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    out_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Forecast with the serving model from the warehouse at ``model_dir``, without retraining.

    Raises before any write if the model is missing or expects different features. The forecast is written to
    ``curtailment_forecasts`` with the model's ``trained_until``, overwriting any forecast with the same ``origin``.
    """
    model, features = _load_model_and_features(
        Warehouse(spark, model_dir), GridData.of(spark, source), today
    )
    forecast = _score_horizon(model, features, today)
    trained_until = lit(model.trained_until).cast("timestamp")
    return archive_forecast(
        Warehouse(spark, out_dir),
        forecast.withColumn("trained_until", trained_until),
        today,
    )


def fit_serving_model(
    warehouse: Warehouse,
    training_df: DataFrame,
    today: date,
    boosting: Boosting = FULL_BOOSTING,
) -> None:
    """Fit a model on the rows before ``today`` and save it as the serving model."""
    history = training_df.filter(col("timestamp") < lit(utc_midnight(today)))
    save_forecaster(warehouse, SERVING_MODEL, fit_forecaster(history, boosting))


def model_forecast(
    warehouse: Warehouse,
    data: GridData,
    training_df: DataFrame,
    today: date,
    boosting: Boosting,
) -> DataFrame:
    """Fit and save the serving model, then reload it and score the forecast horizon."""
    fit_serving_model(warehouse, training_df, today, boosting)
    return _score_horizon(*_load_model_and_features(warehouse, data, today), today)


def fill_missing_weather(hours: DataFrame, data: GridData, today: date) -> DataFrame:
    """Fill missing weather in the horizon with the latest observation for the same hour of day."""
    return fill_from_same_hour(
        hours, data.last_regional_weather(today), WEATHER_MEASURES, utc_midnight(today)
    )


def archive_forecast(
    warehouse: Warehouse, forecast: DataFrame, today: date
) -> DataFrame:
    """Write a forecast to the archive, which is partitioned by ``origin``, and return the stored rows."""
    archive_df = forecast.select(lit(utc_midnight(today)).alias("origin"), "*")
    warehouse.replace_weeks(FORECAST_ARCHIVE, archive_df, utc_date("origin"), [today])
    return warehouse.read(FORECAST_ARCHIVE, [today])


def forecast_accuracy_48h(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    boosting: Boosting = FULL_BOOSTING,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Backtest a point-in-time forecast from a past date and return its errors against actuals, by lead day.

    The model's test error is optimistic because test rows have observed weather, output and demand, and complete lags.
    Here, training and features exclude every row that landed, was fetched or was published after the origin.
    """
    origin = utc_midnight(today)
    snapshot = GridData(spark, data_dir, zone=zone, as_of=origin).materialized()
    history = snapshot.training_frame().filter(col("timestamp") < lit(origin))
    model = fit_forecaster(materialize_by_series(history), boosting)
    features = point_in_time_frame(spark, data_dir, DateRange(today, today), zone)
    forecast = score_horizon(
        model, materialize(fill_missing_weather(features, snapshot, today)), origin
    )
    return horizon_errors(forecast, GridData(spark, data_dir).curtailment(), origin)


def charge_action_card(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    today: date = TODAY,
    boosting: Boosting = FULL_BOOSTING,
    threshold_share: float = THRESHOLD_SHARE,
    impact: ImpactFactors = DEFAULT_IMPACT,
) -> DataFrame:
    """Return each region's forecast curve, the battery charging window around its peak and the estimated impact."""
    data = GridData.of(spark, source)
    forecast = curtailment_forecast_48h(spark, data, out_dir, today, boosting)
    return action_cards_with_curve(forecast, threshold_share, impact, zone=data.zone)


def baseline_action_card(
    spark: SparkSession,
    source: Source,
    today: date = TODAY,
    threshold_share: float = THRESHOLD_SHARE,
    impact: ImpactFactors = DEFAULT_IMPACT,
) -> DataFrame:
    """Return charging recommendations from the naive forecast, as a fallback when no model is available."""
    data = GridData.of(spark, source)
    return action_cards(
        baseline_forecast_48h(spark, data, today),
        "baseline_mwh",
        threshold_share,
        impact,
        data.zone,
    )


def forecast_charge_runs(
    spark: SparkSession,
    source: Source,
    today: date = TODAY,
    threshold_share: float = THRESHOLD_SHARE,
) -> DataFrame:
    """Return all candidate charging windows in the naive forecast, ranked by energy."""
    return ranked_windows(
        baseline_forecast_48h(spark, source, today), "baseline_mwh", threshold_share
    )


def charge_window_backtest(
    spark: SparkSession, source: Source, threshold_share: float = THRESHOLD_SHARE
) -> DataFrame:
    """For each past day, return the actual curtailed energy in the window selected from the previous day's data."""
    data = GridData.of(spark, source)
    return backtest_windows(
        with_lags(data.curtailment()), threshold_share, zone=data.zone
    )


def _load_model_and_features(
    model_warehouse: Warehouse, data: GridData, today: date
) -> tuple[Forecaster, DataFrame]:
    """Load the serving model and build the features concurrently, since loading barely uses the cluster."""
    require_forecaster(model_warehouse, SERVING_MODEL)
    jobs = partial(load_forecaster, model_warehouse, SERVING_MODEL), partial(
        _build_horizon_features, data, today
    )
    return tuple(run_concurrently(data.spark, call, jobs))


def _build_horizon_features(data: GridData, today: date) -> DataFrame:
    features = fill_missing_weather(data.outlook(today), data, today)
    return materialize_by_series(
        with_weather(features, data.regional_weather_forecast(today))
    )


def _score_horizon(model: Forecaster, features: DataFrame, today: date) -> DataFrame:
    predictions = score_horizon(model, features, utc_midnight(today))
    return assert_complete_horizon(
        predictions.select(*REGION_HOUR_KEY, FORECAST_MWH, "baseline_mwh")
    )
