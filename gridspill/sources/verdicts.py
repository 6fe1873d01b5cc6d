"""Shared download validation helpers. Each download gets a ``status`` and is used only if that is ``ok``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, when

OK = "ok"


def download_failed() -> Column:
    """Return whether the request timed out or received an HTTP status other than 200."""
    return ~col("http_status").eqNullSafe(200)


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated once, however often the column is referenced.

    Catalyst inlines projected expressions during predicate pushdown, which would parse the same document repeatedly.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(col_name, explode_outer(array(expr)))


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the downloads that failed validation."""
    return validated_df.filter(col("status") != OK)


def drop_valid_bodies(validated_df: DataFrame) -> DataFrame:
    """Null out ``body`` for valid downloads to reduce storage and shuffle size. Only quarantined rows need it."""
    return validated_df.withColumn("body", when(col("status") != OK, col("body")))
