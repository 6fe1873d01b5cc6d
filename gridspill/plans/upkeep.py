"""Table maintenance: compact incrementally loaded tables and expire superseded files."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from gridspill.defaults import RETENTION_HOURS
from gridspill.functions.measures import sum_columns
from gridspill.plans.stored import CURTAILMENT, compact, read_hourly
from gridspill.session import materialize, create_small_df
from gridspill.sources.schemas import CURTAILMENT_MEASURES
from gridspill.sources.warehouse import Warehouse, write_id

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "compacted_weeks int, files_before bigint, bytes_before bigint, files_after bigint, bytes_after bigint, "
    "removed_folders int, removable_folders array<string>"
)


def table_compaction(
    spark: SparkSession,
    out_dir: str,
    table: str = CURTAILMENT,
    retention_hours: float = RETENTION_HOURS,
) -> DataFrame:
    """Compact a table and report its file count and size before and after. Readers see the same rows throughout.

    ``removable_folders`` lists directories superseded more than ``retention_hours`` ago. They were written by earlier
    runs, so they are reported but not deleted.
    """
    return compact_and_expire(
        Warehouse(spark, out_dir), table, timedelta(hours=retention_hours)
    )


def compact_and_expire(
    warehouse: Warehouse, table: str, retention: timedelta
) -> DataFrame:
    """Compact a table, expire its superseded files, and save a one-row report as ``<table>_compaction``."""
    usage_before = warehouse.usage(table)
    weeks = compact(warehouse, table)
    expiry = warehouse.expire(table, retention)
    usage_after = warehouse.usage(table)
    log.info(
        "table %s: %d files of %d bytes before compaction, %d of %d after",
        table,
        *usage_before,
        *usage_after,
    )
    report = create_small_df(
        warehouse.spark,
        [(len(weeks), *usage_before, *usage_after, len(expiry.removed), expiry.left)],
        _REPORT_SCHEMA,
    )
    return warehouse.save_json(f"{table}_compaction", report)


def compact_curtailment(warehouse: Warehouse, retention: timedelta) -> DataFrame:
    """Run ``compact_and_expire`` on ``curtailment`` and return each region's totals and row counts before and after."""
    by_region = (
        warehouse.read(CURTAILMENT)
        .select("region", write_id().alias("increment"))
        .groupBy("region")
    )
    increment_count = count_distinct("increment").alias("increments")
    counts_before = materialize(
        by_region.agg(increment_count, count("*").alias("rows_before"))
    )
    compact_and_expire(warehouse, CURTAILMENT, retention)
    counts_after = (
        warehouse.read(CURTAILMENT)
        .groupBy("region")
        .agg(count("*").alias("rows_after"))
    )
    totals = (
        read_hourly(warehouse, CURTAILMENT)
        .groupBy("region")
        .agg(*sum_columns(*CURTAILMENT_MEASURES))
    )
    return counts_before.join(counts_after, "region").join(totals, "region")
