"""Numeric expressions and aggregates for measurements, where both NaN and null represent missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    nanvl,
    signum,
    stddev_pop,
    try_divide,
    when,
)

# Absolute tolerance for equality checks, since floating-point sums vary slightly with summation order.
TOLERANCE = 1e-6

_COMPARISON_DECIMALS = 6

# Relative rounding error that can accumulate over a few thousand additions.
RELATIVE_TOLERANCE = 1e-12


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, so that aggregates skip it and comparisons do not match it."""
    return nanvl(column, lit(None).cast("double"))


def total(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0.0))


def sum_columns(*names: str) -> list[Column]:
    """Return a ``total`` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in a group that satisfy the condition."""
    return avg(condition.cast("double"))


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return when(denominator > 0, try_divide(numerator, denominator))


def round_for_comparison(column: Column | str) -> Column:
    """Round to the precision used for ranking, so that summation order cannot break ties."""
    return F.round(column, _COMPARISON_DECIMALS)


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign and fraction; null otherwise, including for exponents and NaN."""
    return when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def mean_absolute_error(actual: str, predicted: str) -> Column:
    """Compute the mean absolute error over a group, or null if no row has both values."""
    return avg(F.abs(col(actual) - col(predicted)))


def has_variation(column: Column | str, tolerance: float = 0.0) -> Column:
    """Return whether a group's range (max - min) exceeds rounding error, or is at least ``tolerance`` if nonzero."""
    value_range = F.max(column) - F.min(column)
    return (
        value_range >= tolerance
        if tolerance
        else value_range > RELATIVE_TOLERANCE * F.abs(F.max(column))
    )


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r over a group, or null if either column is constant. Both must be null in the same rows."""
    return when(
        has_variation(x) & has_variation(y),
        correlation_from_moments(covar_pop(x, y), stddev_pop(x), stddev_pop(y)),
    )


def correlation_from_moments(
    covariance: Column, stddev_x: Column, stddev_y: Column
) -> Column:
    """Compute Pearson's r from moments, clamped to [-1, 1]. ``F.corr`` raises on a constant column in ANSI mode."""
    r = nan_to_null(try_divide(covariance, stddev_x * stddev_y))
    return when(F.abs(r) > 1, signum(r)).otherwise(r)
