from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from gridspill.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    TableNotFoundError,
)
from gridspill.plans.tables import export_csv, read_in_time_order
from gridspill.sources.warehouse import utc_week
from tests.builders import CURTAILMENT_SCHEMA, curtailment, make_df, hour, utc
from tests.comparison import assert_rows_equal, collect_rows

WEEKS = [date(2026, 1, 5), date(2026, 1, 12), date(2026, 1, 19)]


@pytest.fixture
def three_weeks(spark):
    return curtailment(spark, {hour(0): 1, hour(168): 2, hour(336): 3})


def test_replace_is_idempotent_and_append_keeps_duplicates(warehouse, three_weeks):
    write_results = [
        warehouse.write("t", three_weeks),
        warehouse.write("t", three_weeks),
    ]
    write_results.append(warehouse.write("t", three_weeks, mode="append"))
    assert write_results == [(3, 3), (3, 3), (3, 6)]


def test_unknown_mode_is_rejected_before_writing(warehouse, three_weeks):
    with pytest.raises(ValueError, match="upsert"):
        warehouse.write("t", three_weeks, mode="upsert")
    assert not Path(warehouse.root).exists()


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(
    warehouse, three_weeks
):
    warehouse.append("t", three_weeks)
    warehouse.append("t", three_weeks.select(*reversed(three_weeks.columns)))
    for mismatched_df in (
        three_weeks.drop("region"),
        three_weeks.withColumn("region", lit(1)),
    ):
        with pytest.raises(SchemaMismatchError):
            warehouse.append("t", mismatched_df)
    assert_rows_equal(warehouse.read("t"), collect_rows(three_weeks) * 2)


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(TableNotFoundError, match="curtailment"):
        read_in_time_order(warehouse, "curtailment")


def test_failed_write_preserves_table_and_leaves_no_orphan_files(
    warehouse, three_weeks
):
    warehouse.replace("t", three_weeks, progress={"month": 1})
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.replace(
            "t", warehouse.read("t").filter(raise_error(lit("disk full")).isNull())
        )
    assert_rows_equal(warehouse.read("t"), three_weeks)
    assert warehouse.progress("t") == {"month": 1}
    assert warehouse.superseded_folders("t") == []


def test_replace_weeks_preserves_other_partitions_and_previous_snapshot(
    spark, warehouse, three_weeks
):
    snapshot_df = warehouse.replace("t", three_weeks, utc_week())
    first_week_files = warehouse.read("t", WEEKS[:1]).inputFiles()

    warehouse.replace_weeks(
        "t", curtailment(spark, {hour(170): 9}), utc_week(), WEEKS[1:]
    )

    assert_rows_equal(
        warehouse.read("t"), curtailment(spark, {hour(0): 1, hour(170): 9})
    )
    assert_rows_equal(snapshot_df, three_weeks)
    assert warehouse.weeks("t") == WEEKS[:2]
    assert warehouse.read("t", WEEKS[:1]).inputFiles() == first_week_files
    assert [Path(folder).name for folder in warehouse.superseded_folders("t")] == [
        f"week={week}" for week in WEEKS[1:]
    ]


def test_replace_weeks_rejects_rows_outside_target_partitions(warehouse, three_weeks):
    with pytest.raises(ValueError, match="2026-01-19"):
        warehouse.replace_weeks("t", three_weeks, utc_week(), WEEKS[:2])
    assert not warehouse.exists("t")


def test_concurrent_write_raises_and_preserves_first_commit(warehouse, three_weeks):
    with pytest.raises(ConcurrentWriteError):
        warehouse.append(
            "t",
            three_weeks,
            before_publish=lambda: warehouse.append("t", three_weeks.limit(1)),
        )
    assert warehouse.read("t").count() == 1


def test_ordered_read_sorts_by_timestamp_then_region(spark, warehouse):
    keys = [
        (region, hour(offset))
        for offset in range(30)
        for region in ("B", "Z", "a", "é")
    ]
    warehouse.replace(
        "t",
        make_df(spark, "region string, timestamp timestamp", keys[::-1]).repartition(3),
    )
    assert collect_rows(read_in_time_order(warehouse, "t")) == [
        (row_number, *key) for row_number, key in enumerate(keys, start=1)
    ]


def test_csv_export_round_trips_and_overwrites_previous_export(
    spark, warehouse, three_weeks
):
    regions = ["a,b", 'say "hi"', '"', '""', " padded ", ""]
    regions += ["two\nlines", "cr\rlf\r\n", "back\\", "#1", "Zoné ☀", "null"]
    rows = [
        (region, utc("2025-11-02T08:00:00.000001"), 0.1 + 0.2, 1e-300, -1e22)
        for region in regions
    ]
    export_csv(warehouse, "export", three_weeks)

    assert sorted(
        collect_rows(
            export_csv(warehouse, "export", make_df(spark, CURTAILMENT_SCHEMA, rows))
        )
    ) == sorted(rows)
    for file in Path(warehouse.location("export")).glob("*.csv"):
        assert file.read_text("utf-8").startswith("region,timestamp,")
        assert ",2025-11-02T08:00:00.000001Z," in file.read_text("utf-8")
