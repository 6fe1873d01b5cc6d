"""Versioning and merging of revised daily reports.

A revision replaces a whole daily report, and the same hour can appear under several report dates. To support retracting
a day, a revisable table stores *report hours*: hourly sums per region, ``report_date`` and version (``revised_at``,
null for the original). Rows without a timestamp are kept as a single null-timestamp row, so a version with no hours
still supersedes earlier versions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, struct, when

from gridspill.functions.measures import TOLERANCE, total
from gridspill.operators.curtailment import split_by_cause, sum_by_timestamp
from gridspill.sources.schemas import CURTAILMENT_MEASURES

REPORT_KEY = ["region", "report_date"]
VERSION_KEY = [*REPORT_KEY, "revised_at"]

_CHANGED_AMOUNTS = dict(
    zip(
        CURTAILMENT_MEASURES,
        ("total_mwh", "transmission_mwh", "oversupply_mwh"),
        strict=True,
    )
)


def original_report_hours(reports: DataFrame) -> DataFrame:
    """Aggregate original reports into report hours, regardless of when their rows landed."""
    return sum_by_timestamp(
        split_by_cause(
            reports.withColumn("revised_at", lit(None).cast("timestamp")), VERSION_KEY
        ),
        VERSION_KEY,
    )


def revised_report_hours(revisions: DataFrame) -> DataFrame:
    """Aggregate revisions into report hours. All rows of a revision share the same ``landed_at``."""
    return sum_by_timestamp(
        split_by_cause(
            revisions.withColumnRenamed("landed_at", "revised_at"), VERSION_KEY
        ),
        VERSION_KEY,
    )


def keep_latest_versions(report_hours: DataFrame) -> DataFrame:
    """Keep the latest version of each report."""
    is_latest = col("revised_at").eqNullSafe(
        F.max("revised_at").over(Window.partitionBy(*REPORT_KEY))
    )
    return report_hours.withColumn("newest", is_latest).filter("newest").drop("newest")


def apply_whole_revisions(current_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Upsert complete revisions into the current report hours. This operation is idempotent."""
    return keep_latest_versions(
        current_df.join(revised_df, VERSION_KEY, "left_anti").unionByName(revised_df)
    )


def merge_version_parts(report_hours: DataFrame) -> DataFrame:
    """Keep the latest version of each report and sum its partial aggregates."""
    return sum_by_timestamp(keep_latest_versions(report_hours), VERSION_KEY)


def sum_report_hours(report_hours: DataFrame) -> DataFrame:
    """Aggregate report hours into the hourly curtailment table."""
    return sum_by_timestamp(report_hours.filter(col("timestamp").isNotNull()))


def get_merge_actions(current_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Return the merge ``action`` for each revised report: ``inserted``, ``replaced``, or ``kept`` if not newer."""
    stored_versions = current_df.groupBy(*REPORT_KEY).agg(
        struct(F.max("revised_at").alias("revised_at")).alias("stored")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored.revised_at") >= col("revised_at"), "kept")
        .otherwise("replaced")
    )
    latest_revisions = revised_df.groupBy(*REPORT_KEY).agg(
        F.max("revised_at").alias("revised_at")
    )
    return latest_revisions.join(stored_versions, REPORT_KEY, "left").select(
        *VERSION_KEY, action.alias("action")
    )


def diff_hours(original_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Return the hours that revisions ``insert``, ``update`` or ``delete``, with their old and new amounts.

    Old and new amounts are computed in a single aggregation, which avoids building and joining two tables.
    """
    is_original = col("revised_at").isNull()
    is_latest = col("revised_at").eqNullSafe(
        F.max("revised_at").over(Window.partitionBy(*REPORT_KEY))
    )
    versions = (
        original_df.unionByName(revised_df)
        .repartition("region")
        .withColumns({"old": is_original, "new": is_latest})
    )
    agg_exprs = [
        when(bool_or(side), total(when(col(side), col(measure)))).alias(
            f"{side}_{name}"
        )
        for side in ("old", "new")
        for measure, name in _CHANGED_AMOUNTS.items()
    ]
    hourly_df = (
        versions.filter(col("timestamp").isNotNull())
        .groupBy("region", "timestamp")
        .agg(*agg_exprs)
    )

    has_old = col("old_total_mwh").isNotNull()
    has_new = col("new_total_mwh").isNotNull()
    max_abs_diff = greatest(
        *(
            F.abs(col(f"new_{name}") - col(f"old_{name}"))
            for name in _CHANGED_AMOUNTS.values()
        )
    )
    change_type = (
        when(has_new & ~has_old, "insert")
        .when(has_old & ~has_new, "delete")
        .when(max_abs_diff > TOLERANCE, "update")
    )
    changes = hourly_df.select(
        "region", "timestamp", change_type.alias("change"), *hourly_df.columns[2:]
    )
    return changes.filter(col("change").isNotNull())
