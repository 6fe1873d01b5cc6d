"""Per-region linear models.

A region has at most one row per hour, so each fit is a small matrix problem regardless of fleet size, and regions are
fitted in parallel. Each model is one row in a table, looked up with a join and applied in the JVM.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    unix_micros,
    when,
)

from gridspill.functions.measures import mean_absolute_error
from gridspill.models.forecaster import FORECAST_MWH
from gridspill.operators.features import BASELINE, FEATURES, TARGET, require_features

# Two weeks of hourly data. A region with fewer training rows gets no model of its own.
MIN_TRAINING_ROWS = 336

_PENALTY = 0.01
_POOLED_PENALTY = 0.001
_HINGE_PASSES = 6

# Seasonal features have few independent observations, regardless of row count. Without stronger regularization they
# overfit the trend of the training months and extrapolate it into the next.
_SEASONAL_PENALTIES = {
    "month": 10.0,
    "month_sin": 10.0,
    "month_cos": 10.0,
    "capacity_mwh": 10.0,
    "temp_c": 1.0,
    "curtailed_roll_7d": 1.0,
}

_MODEL_SCHEMA = "region string, intercept double, weights array<double>, lows array<double>, highs array<double>"


def fit_ridge_per_region(
    training: DataFrame,
    inputs: Sequence[Column],
    target: str,
    fewest_rows: int,
    penalty: float | Sequence[float] = _PENALTY,
    clipped: bool = False,
) -> DataFrame:
    """Fit a ridge regression for each region with at least ``fewest_rows`` rows, recording each input's range.

    Set ``clipped`` when predictions will be clipped at 0. An hour without curtailment then has no loss if it is
    predicted below 0, so the model is refitted without such hours to keep them from biasing it.
    """
    max_passes = _HINGE_PASSES if clipped else 1

    def solve_ridge(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
        mean, std = x.mean(axis=0), x.std(axis=0)
        std[std < 1e-9] = np.inf
        z = (x - mean) / std
        gram = z.T @ z + len(y) * np.eye(x.shape[1]) * penalty
        weights = np.linalg.solve(gram, z.T @ (y - y.mean())) / std
        return y.mean() - mean @ weights, weights

    def fit_region(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < fewest_rows:
            return pd.DataFrame()
        pdf = pdf.sort_values("micros")
        x = np.stack(pdf["inputs"].to_numpy())
        y = pdf[target].to_numpy()
        is_active = np.ones(len(y), dtype=bool)
        for _ in range(max_passes):
            intercept, weights = solve_ridge(x[is_active], y[is_active])
            is_active = (y > 0) | (x @ weights + intercept > 0)
            if not is_active.any():
                break
        return pd.DataFrame(
            [(pdf["region"].iloc[0], intercept, weights, x.min(axis=0), x.max(axis=0))]
        )

    examples = training.select(
        "region",
        unix_micros("timestamp").alias("micros"),
        _assemble_vector(inputs),
        target,
    )
    return examples.groupBy("region").applyInPandas(fit_region, _MODEL_SCHEMA)


def apply_ridge(
    df: DataFrame, models: DataFrame, inputs: Sequence[Column], output_col: str
) -> DataFrame:
    """Add each row's prediction from its region's model, or null if the region has no model.

    Inputs are clamped to their training range, because a linear model fitted in winter extrapolates poorly to spring.
    """
    terms = (
        col("weights")[i]
        * least(greatest(value.cast("double"), col("lows")[i]), col("highs")[i])
        for i, value in enumerate(inputs)
    )
    return df.join(models, "region", "left").select(
        *df.columns, sum(terms, col("intercept")).alias(output_col)
    )


def fit_regional_forecasters(
    training: DataFrame, fewest_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Fit one curtailment model per region, using only that region's rows."""
    penalties = [_SEASONAL_PENALTIES.get(name, _PENALTY) for name in FEATURES]
    return fit_ridge_per_region(
        require_features(training),
        _feature_columns(),
        TARGET,
        fewest_rows,
        penalties,
        clipped=True,
    )


def score_by_region(models: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``forecast_mwh``, clipped at 0; null for regions without a model."""
    forecast = col(FORECAST_MWH)
    scored = apply_ridge(require_features(df), models, _feature_columns(), FORECAST_MWH)
    return scored.withColumn(FORECAST_MWH, when(forecast < 0, 0.0).otherwise(forecast))


def compare_regional_forecasters(
    models: DataFrame, training: DataFrame, test: DataFrame
) -> DataFrame:
    """Return each region's row counts, whether it has a model, and the test MAE of the model and the baseline."""
    errors = (
        score_by_region(models, test)
        .groupBy("region")
        .agg(
            count("*").alias("test_rows"),
            mean_absolute_error(TARGET, BASELINE).alias("baseline_mae"),
            mean_absolute_error(TARGET, FORECAST_MWH).alias("model_mae"),
        )
    )
    return (
        training.groupBy("region")
        .agg(count("*").alias("train_rows"))
        .join(models.select("region", lit(True).alias("trained")), "region", "left")
        .join(errors, "region", "full")
        .fillna({"train_rows": 0, "test_rows": 0, "trained": False})
        .select(
            "region", "train_rows", "test_rows", "trained", "baseline_mae", "model_mae"
        )
    )


def predict_renewable_output(
    training: DataFrame, df: DataFrame, fewest_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Add ``predicted_solar_mwh`` and ``predicted_wind_mwh`` using only calendar, weather and capacity features.

    A regional model captures its region's plant mix. Regions with too little history fall back to a pooled model.
    """
    for measure, terms in _renewable_features().items():
        inputs = [term * col("capacity_mwh") for term in terms]
        output_col = f"predicted_{measure}"
        df = apply_ridge(
            df,
            fit_ridge_per_region(training, inputs, measure, fewest_rows),
            inputs,
            output_col,
        )
        df = df.withColumn(
            output_col,
            coalesce(output_col, _pooled_prediction(training, terms, measure)),
        )
    return df


def _renewable_features() -> dict[str, list[Column]]:
    """Return the features for output per installed megawatt. Panels saturate in strong sun, turbines in strong wind."""
    solar = greatest("irradiance_w_m2", lit(0.0))
    rated_speed_ms = 14.0
    wind = least("wind_speed_ms", lit(rated_speed_ms))
    return {
        "solar_mwh": [
            lit(1.0),
            solar,
            sqrt(solar),
            solar * col("hour_cos"),
            solar * col("cloud_cover_pct"),
        ],
        "wind_mwh": [lit(1.0), wind, wind * wind],
    }


def _pooled_prediction(
    training: DataFrame, terms: Sequence[Column], measure: str
) -> Column:
    """Predict output with a pooled model, fitted on output per megawatt so that large regions do not dominate."""
    capacity = col("capacity_mwh")
    valid_df = training.where(capacity > 0)
    if valid_df.isEmpty():
        return lit(training.agg(avg(measure)).first()[0]).cast("double")
    per_megawatt = least(try_divide(measure, capacity), lit(1.0))
    examples = valid_df.select(
        array_to_vector(_assemble_vector(terms)).alias("features"),
        per_megawatt.alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=_POOLED_PENALTY).fit(examples)
    weighted = (
        term * weight
        for term, weight in zip(
            terms, model.coefficients.toArray().tolist(), strict=True
        )
    )
    return capacity * sum(weighted, lit(model.intercept))


def _feature_columns() -> list[Column]:
    return [col(name) for name in FEATURES]


def _assemble_vector(inputs: Sequence[Column]) -> Column:
    return array(*(value.cast("double") for value in inputs)).alias("inputs")
