"""Jobs that sort and aggregate full histories must scale their task count with input size."""

import pytest

from gridspill import session
from gridspill.operators.revisions import revised_report_hours
from gridspill.plans import stored
from gridspill.plans.revisions import store_revisable
from gridspill.session import small_tasks
from tests.builders import feed, hour, make_report


def test_shuffle_partitions_scale_with_input_and_conf_is_restored_on_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "_SMALL_TASK_BYTES", 32 << 10)
    original_conf = spark.conf.getAll
    partition_counts = []
    for row_count in (20_000, 200_000):
        path = str(tmp_path / f"{row_count} rows")
        spark.range(row_count, numPartitions=1).selectExpr(
            "xxhash64(id) AS hash"
        ).write.parquet(path)
        with pytest.raises(KeyError), small_tasks(spark.read.parquet(path)):
            partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
            raise KeyError
    assert partition_counts[1] == pytest.approx(10 * partition_counts[0], rel=0.2)
    assert spark.conf.getAll == original_conf


def test_revised_table_aggregation_scales_partitions_with_row_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(stored, "_REPORT_HOURS_PER_TASK", 2)
    reports_df = feed(
        spark,
        "curtailment_reports",
        [make_report(hour(0), 1, region=f"R{i}") for i in range(10)],
    )
    store_revisable(warehouse, reports_df)
    stored.append_increment(
        warehouse, stored.CURTAILMENT, revised_report_hours(reports_df)
    )
    hourly_df = stored.read_hourly(warehouse, stored.CURTAILMENT)
    assert (hourly_df.count(), hourly_df.rdd.getNumPartitions()) == (10, 10)
