from datetime import timedelta
from pathlib import Path

import pytest

from gridspill.plans.stored import append_increment, compact, read_hourly
from gridspill.plans.upkeep import (
    compact_and_expire,
    compact_curtailment,
    table_compaction,
)
from gridspill.sources.warehouse import Warehouse
from tests.builders import curtailment, hour
from tests.comparison import assert_rows_equal

INCREMENTS = [
    {hour(0): 1, hour(1): 2, hour(200): 4},
    {hour(1): 8},
    {hour(1): 16, hour(400): 32},
]
EXPECTED_SUMS = {hour(0): 1, hour(1): 26, hour(200): 4, hour(400): 32}


@pytest.fixture
def grown(spark, warehouse) -> Warehouse:
    for increment in INCREMENTS:
        append_increment(warehouse, "curtailment", curtailment(spark, increment))
    return warehouse


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root, "curtailment").rglob("*.parquet"))


def test_compaction_preserves_sums_and_deletes_superseded_files(spark, grown):
    assert_rows_equal(
        read_hourly(grown, "curtailment"), curtailment(spark, EXPECTED_SUMS)
    )
    files_before = list_data_files(grown)
    assert_rows_equal(
        compact_curtailment(grown, timedelta(0)), [("A", 3, 6, 4, 63, 0, 63)]
    )
    assert_rows_equal(grown.read("curtailment"), curtailment(spark, EXPECTED_SUMS))
    files_after = list_data_files(grown)
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        5,
        3,
        2,
    )

    rerun_report = compact_and_expire(grown, "curtailment", timedelta(0)).first()
    assert (rerun_report.compacted_weeks, rerun_report.files_after) == (
        0,
        3,
    ) and list_data_files(grown) == files_after
    append_increment(grown, "curtailment", curtailment(spark, {hour(0): 64}))
    assert_rows_equal(
        read_hourly(grown, "curtailment"),
        curtailment(spark, EXPECTED_SUMS | {hour(0): 65}),
    )


def test_previous_snapshot_stays_readable_during_retention_period(spark, grown):
    snapshot_df = read_hourly(grown, "curtailment")
    report = compact_and_expire(grown, "curtailment", timedelta(hours=1)).first()
    assert (report.files_before, report.files_after, report.removed_folders) == (
        5,
        6,
        0,
    )
    assert_rows_equal(snapshot_df, curtailment(spark, EXPECTED_SUMS))
    assert len(grown.expire("curtailment", timedelta(microseconds=1)).removed) == 3


def test_files_from_previous_runs_are_reported_but_not_deleted(spark, grown):
    files_before = list_data_files(grown)
    report = table_compaction(spark, grown.root, retention_hours=0).first()
    assert (
        report.compacted_weeks,
        report.removed_folders,
        len(report.removable_folders),
    ) == (1, 0, 3)
    assert files_before < list_data_files(grown)


def test_failed_compaction_leaves_table_readable(spark, grown, monkeypatch):
    monkeypatch.delattr(Warehouse, "_publish")
    with pytest.raises(AttributeError):
        compact(grown, "curtailment")
    assert_rows_equal(
        read_hourly(grown, "curtailment"), curtailment(spark, EXPECTED_SUMS)
    )
