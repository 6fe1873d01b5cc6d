"""Statistics for the exploratory plots, used to assess whether the data has enough signal for forecasting."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    covar_pop,
    floor,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from gridspill.defaults import LOCAL_TIMEZONE
from gridspill.functions.clock import local_hour
from gridspill.functions.measures import (
    correlation,
    correlation_from_moments,
    fraction_where,
    has_variation,
)
from gridspill.operators.features import MEASURED_FEATURES, TARGET
from gridspill.operators.history import MIDDAY
from gridspill.operators.selection import top_per_key
from gridspill.operators.timeseries import REGION_HOUR_KEY

IRRADIANCE = "irradiance_w_m2"
CURTAILED = "total_curtailed_mwh"

# A derived column with a range below this is treated as constant, since the spread is only rounding error.
_ZERO_SPREAD_TOLERANCE = 1e-9


def fit_irradiance_regression(aligned_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of curtailment on irradiance per region, and compute their correlation."""
    fitted_slope = try_divide(covar_pop(IRRADIANCE, CURTAILED), var_pop(IRRADIANCE))
    fitted_line = struct(
        fitted_slope.alias("slope"),
        (avg(CURTAILED) - fitted_slope * avg(IRRADIANCE)).alias("at_0"),
    )
    constant_line = struct(lit(0.0).alias("slope"), F.max(CURTAILED).alias("at_0"))
    coefficients = when(
        has_variation(IRRADIANCE),
        when(has_variation(CURTAILED), fitted_line).otherwise(constant_line),
    )
    return (
        _drop_null_irradiance(aligned_df)
        .groupBy("region")
        .agg(
            count("*").alias("hours"),
            correlation(IRRADIANCE, CURTAILED).alias("correlation"),
            coefficients["slope"].alias("slope"),
            coefficients["at_0"].alias("intercept"),
        )
    )


def curtailment_by_irradiance(aligned_df: DataFrame, bin_width: int = 100) -> DataFrame:
    """Return the mean, maximum and frequency of curtailment per region and irradiance bin."""
    bin_start = floor(col(IRRADIANCE) / bin_width) * bin_width
    return (
        _drop_null_irradiance(aligned_df)
        .groupBy("region", bin_start.alias("bin_start"))
        .agg(
            count("*").alias("hours"),
            avg(CURTAILED).alias("mean_curtailed_mwh"),
            F.max(CURTAILED).alias("max_curtailed_mwh"),
            fraction_where(col(CURTAILED) > 0).alias("curtailed_share"),
        )
    )


def sample_hours(
    aligned_df: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each region's hours, numbered chronologically.

    Selects the rows with the lowest seeded hash, so the sample is deterministic across row orders and task retries.
    """
    region_window = Window.partitionBy("region")
    population_df = _drop_null_irradiance(aligned_df).withColumn(
        "population", count("*").over(region_window)
    )
    sample_df = top_per_key(
        population_df,
        ["region"],
        [xxhash64(lit(seed), *REGION_HOUR_KEY), "timestamp"],
        sample_size,
        "draw",
    )
    sample_no = row_number().over(region_window.orderBy("timestamp"))
    return sample_df.select(
        "region",
        sample_no.alias("sample_no"),
        "population",
        "timestamp",
        IRRADIANCE,
        CURTAILED,
    )


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the measured features and the target per region, in a single pass."""
    col_names = sorted((*MEASURED_FEATURES, TARGET))
    index_pairs = list(combinations(range(len(col_names)), 2))
    moments = df.groupBy("region").agg(
        count("*").alias("hours"),
        array(
            *(
                when(has_variation(name, _ZERO_SPREAD_TOLERANCE), stddev_pop(name))
                for name in col_names
            )
        ).alias("deviations"),
        array(*(covar_pop(col_names[a], col_names[b]) for a, b in index_pairs)).alias(
            "covariances"
        ),
    )
    a, b = (
        lit(list(indices))[col("pair")] for indices in zip(*index_pairs, strict=True)
    )
    stddevs = col("deviations")
    return moments.select(
        "*", posexplode("covariances").alias("pair", "covariance")
    ).select(
        "region",
        lit(col_names)[a].alias("column_a"),
        lit(col_names)[b].alias("column_b"),
        "hours",
        correlation_from_moments(col("covariance"), stddevs[a], stddevs[b]).alias(
            "correlation"
        ),
    )


def assess_modelling_readiness(
    aligned_df: DataFrame, regions: DataFrame, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Mark regions ``go`` if curtailment is higher at midday, has causes and rises with irradiance, else ``no_go``."""
    curtailed_mwh = col(CURTAILED)
    is_midday = local_hour("timestamp", zone).between(*MIDDAY)
    regional_stats = aligned_df.groupBy("region").agg(
        count("*").alias("hours"),
        avg(when(is_midday, curtailed_mwh)).alias("midday_mean_mwh"),
        avg(when(~is_midday, curtailed_mwh)).alias("other_mean_mwh"),
        bool_or((col("transmission_mwh") != 0) | (col("oversupply_mwh") != 0)).alias(
            "split_populated"
        ),
        correlation(IRRADIANCE, when(col(IRRADIANCE).isNotNull(), curtailed_mwh)).alias(
            "irradiance_correlation"
        ),
    )
    is_ready = (
        (col("midday_mean_mwh") > col("other_mean_mwh"))
        & col("split_populated")
        & (col("irradiance_correlation") > 0)
    )
    joined_df = (
        regions.select("region")
        .join(regional_stats, "region", "left")
        .fillna({"hours": 0, "split_populated": False})
    )
    return joined_df.withColumn("verdict", when(is_ready, "go").otherwise("no_go"))


def _drop_null_irradiance(aligned_df: DataFrame) -> DataFrame:
    return aligned_df.filter(col(IRRADIANCE).isNotNull())
