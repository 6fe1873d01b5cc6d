"""Feature engineering: hourly alignment, lag features, the training dataset and the train/test split."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    isnan,
    last,
    lit,
    pmod,
    raise_error,
    struct,
    try_divide,
    unix_micros,
    when,
)

from gridspill.defaults import LOCAL_TIMEZONE, TEST_SPAN_HOURS
from gridspill.errors import SchemaMismatchError
from gridspill.functions.calendar import CALENDAR_FEATURES, calendar_columns
from gridspill.functions.clock import MICROS_PER_HOUR, Zone, from_micros
from gridspill.operators.capacity import with_capacity
from gridspill.operators.timeseries import REGION_HOUR_KEY, join_hours
from gridspill.sources.schemas import WEATHER_MEASURES

BASELINE = "curtailed_lag_24h"
GRID_FEATURES = ("demand_mwh", "capacity_mwh", "solar_mwh", "wind_mwh")
LAG_FEATURES = (BASELINE, "curtailed_roll_7d")
MEASURED_FEATURES = (*WEATHER_MEASURES, *GRID_FEATURES, *LAG_FEATURES)
FEATURES = (*CALENDAR_FEATURES, *MEASURED_FEATURES)
TARGET = "target_curtailed_mwh"

LAG_HOURS = 24
ROLLING_HOURS = 168


def align_hours(
    curtailment: DataFrame, generation_load: DataFrame, regional_weather: DataFrame
) -> DataFrame:
    """Inner join the three hourly tables on region and timestamp."""
    return join_hours(join_hours(curtailment, generation_load), regional_weather)


def with_calendar(hourly_df: DataFrame, zone: Zone = LOCAL_TIMEZONE) -> DataFrame:
    """Add calendar features derived from each row's timestamp."""
    return hourly_df.withColumns(calendar_columns("timestamp", zone))


def with_lags(curtailment: DataFrame) -> DataFrame:
    """Add the exact 24-hour lag and the trailing 168-hour mean of total curtailment.

    Both exclude the current row and use time ranges, since the row-based ``lag`` would be misaligned by gaps. The mean
    is null during a region's first week. Rows are bucketed into fixed weeks, so each 168-hour window covers the end of
    one bucket and the start of the next. The mean combines those two running sums without subtraction, so values
    outside the window cannot affect it.
    """
    total_mwh = col("total_curtailed_mwh")
    age = col("age")
    lag_micros = LAG_HOURS * MICROS_PER_HOUR
    week_micros = ROLLING_HOURS * MICROS_PER_HOUR
    week_window = Window.partitionBy("region", "week_age")
    age_window = Window.partitionBy("region").orderBy(age)

    def aggregate_over(window: WindowSpec) -> Column:
        return struct(
            F.sum(total_mwh).over(window).alias("mwh"),
            count(total_mwh).over(window).alias("hours"),
            "week_age",
        )

    age_df = curtailment.repartition("region").withColumn(
        "age", -unix_micros("timestamp")
    )
    partial_sums = (
        age_df.withColumn("week_age", age - pmod(age, lit(week_micros)))
        .withColumn(
            "week_start",
            aggregate_over(
                week_window.orderBy(age.desc()).rangeBetween(
                    Window.unboundedPreceding, -1
                )
            ),
        )
        .withColumn("week_end", aggregate_over(week_window.orderBy(age)))
    )
    oldest_suffix_sum = last("week_end").over(
        age_window.rangeBetween(Window.unboundedPreceding, week_micros)
    )
    unbounded_window = age_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookback_columns = {
        BASELINE: F.max(total_mwh).over(
            age_window.rangeBetween(lag_micros, lag_micros)
        ),
        "week_end": oldest_suffix_sum,
        "series_age": F.max(age).over(unbounded_window),
    }
    segments = when(col("week_end.week_age") > col("week_age"), col("week_end")), col(
        "week_start"
    )
    sum_mwh, hour_count = (
        sum(coalesce(segment[name], lit(0)) for segment in segments)
        for name in ("mwh", "hours")
    )
    rolling_mean = when(
        col("series_age") - age >= week_micros, try_divide(sum_mwh, hour_count)
    )
    lagged_df = partial_sums.withColumns(lookback_columns).withColumn(
        "curtailed_roll_7d", rolling_mean
    )
    return lagged_df.drop("age", "week_age", "week_start", "week_end", "series_age")


def feature_frame(
    curtailment: DataFrame,
    generation_load: DataFrame,
    regional_weather: DataFrame,
    plants: DataFrame,
    zone: Zone = LOCAL_TIMEZONE,
) -> DataFrame:
    """Build the features and target for every aligned hour. Features may be null.

    Lags are computed before the join so they include the hours it drops. Capacity reuses the same shuffle.
    """
    aligned_df = align_hours(
        with_lags(with_capacity(curtailment, plants, zone)),
        generation_load,
        regional_weather,
    )
    return with_calendar(aligned_df, zone).select(
        *REGION_HOUR_KEY, *FEATURES, col("total_curtailed_mwh").alias(TARGET)
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are missing a feature because of the warm-up period or a data gap."""
    return df.dropna(subset=list(MEASURED_FEATURES))


def require_features(df: DataFrame) -> DataFrame:
    """Return ``df``, or raise ``SchemaMismatchError`` if a feature column is missing."""
    if missing_columns := [name for name in FEATURES if name not in df.columns]:
        raise SchemaMismatchError(
            f"the rows lack these features: {', '.join(missing_columns)}"
        )
    return df


def assert_complete(df: DataFrame) -> DataFrame:
    """Add a lazy check that raises when the target is read on a row with a null or NaN feature. Needs no extra scan."""
    feature_values = [col(name).cast("double") for name in FEATURES]
    is_incomplete = reduce(
        or_, (value.isNull() | isnan(value) for value in feature_values)
    )
    error = raise_error(concat(lit("a feature is missing in region "), "region"))
    return require_features(df).withColumn(
        TARGET, when(is_incomplete, error).otherwise(col(TARGET))
    )


def get_split_cutoff(
    df: DataFrame, test_hours: int = TEST_SPAN_HOURS
) -> datetime | None:
    """Return the inclusive end of the training period, shared by all regions, or None if ``df`` is empty."""
    max_micros = df.agg(F.max(unix_micros("timestamp"))).first()[0]
    return (
        None
        if max_micros is None
        else from_micros(max_micros) - timedelta(hours=test_hours)
    )


def is_at_or_before(cutoff: datetime | None) -> Column:
    """Return whether a row's timestamp is at or before the cutoff."""
    return col("timestamp") <= lit(cutoff).cast("timestamp")


def split_at(df: DataFrame, cutoff: datetime | None) -> tuple[DataFrame, DataFrame]:
    """Split into rows at or before the cutoff and rows after it. A random split would leak future data."""
    return df.filter(is_at_or_before(cutoff)), df.filter(~is_at_or_before(cutoff))


def impute_features(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Impute null features with training-period means, and count the imputed values in ``imputed_features``.

    Uses the regional mean, falling back to the global mean and then to 0.
    """
    train_df = df.filter(is_at_or_before(cutoff))
    mean_exprs = [avg(name).alias(name) for name in MEASURED_FEATURES]
    global_means = train_df.agg(*mean_exprs).first()
    regional_means = train_df.groupBy("region").agg(struct(*mean_exprs).alias("mean"))
    imputed_columns = {
        name: coalesce(name, col("mean")[name], lit(global_means[name] or 0.0))
        for name in MEASURED_FEATURES
    }
    imputed_count = sum(col(name).isNull().cast("int") for name in MEASURED_FEATURES)
    return (
        df.join(regional_means, "region", "left")
        .withColumns({**imputed_columns, "imputed_features": imputed_count})
        .drop("mean")
    )
