"""Apply revised daily reports to the curtailment table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gridspill.errors import SchemaMismatchError
from gridspill.operators.revisions import (
    apply_whole_revisions,
    diff_hours,
    original_report_hours,
    get_merge_actions,
    revised_report_hours,
)
from gridspill.plans.grid_data import GridData
from gridspill.plans.stored import CURTAILMENT, read_compacted, read_hourly
from gridspill.session import materialize, materialize_in_small_tasks
from gridspill.sources.warehouse import Warehouse, week_of, collect_distinct_weeks

log = logging.getLogger(__name__)

REVISED_DAYS = "curtailment_revised_days"


def store_revisable(warehouse: Warehouse, reports: DataFrame) -> None:
    """Overwrite the ``curtailment`` table with the original reports, recording the source report of each amount."""
    warehouse.replace(
        CURTAILMENT, original_report_hours(reports), week_of("report_date")
    )


def require_revisable(warehouse: Warehouse) -> None:
    """Raise ``SchemaMismatchError`` if the curtailment table lacks the report lineage needed to apply revisions."""
    if "revised_at" not in warehouse.read(CURTAILMENT, weeks=[]).columns:
        raise SchemaMismatchError(
            f"table '{CURTAILMENT}' cannot take revisions; build it with store_revisable"
        )


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> dict[str, int]:
    """Merge complete revisions into ``curtailment``, and return how many days were inserted, replaced and kept.

    Only week partitions with a revision are read and rewritten. They are committed atomically, so a failed merge leaves
    the table unchanged. The action for each day is written to ``curtailment_revised_days``.
    """
    require_revisable(warehouse)
    revised = materialize(revised_report_hours(revisions))
    partition_week = week_of("report_date")
    affected_weeks = collect_distinct_weeks(revised, partition_week)
    existing = read_compacted(warehouse, CURTAILMENT, affected_weeks)
    warehouse.replace_weeks(
        CURTAILMENT,
        apply_whole_revisions(existing, revised),
        partition_week,
        affected_weeks,
    )

    action_counts = dict(
        warehouse.replace(REVISED_DAYS, get_merge_actions(existing, revised))
        .groupBy("action")
        .count()
        .collect()
    )
    log.info("revised days by action: %s", action_counts)
    return action_counts


def curtailment_revision_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the curtailment table, upsert each day's latest revision, and return the current hourly rows."""
    data = GridData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store_revisable(warehouse, data.reports())
    merge_revisions(warehouse, data.feed("curtailment_revisions"))
    return read_hourly(warehouse, CURTAILMENT)


def curtailment_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours that revisions add, change or remove, with old and new amounts, for downstream reprocessing."""
    data = GridData(spark, data_dir)
    original = original_report_hours(data.reports())
    revised = revised_report_hours(data.feed("curtailment_revisions"))
    return materialize_in_small_tasks(diff_hours(original, revised))
