from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from gridspill.errors import SchemaMismatchError
from gridspill.plans import revisions
from gridspill.plans.stored import CURTAILMENT, read_hourly, store_hourly
from tests.builders import curtailment, feed, hour, make_report
from tests.comparison import assert_rows_equal

REPORTS = [
    make_report(hour(12), 1),
    make_report(hour(13), 2),
    make_report(hour(36), 3),
    make_report(hour(180), 4),
]
REVISIONS = [
    make_report(hour(13), 5, landed_at=hour(900)),
    make_report(hour(12), 6, landed_at=hour(901)),
    make_report(hour(60), 7, landed_at=hour(900)),
    make_report(None, 8, landed_at=hour(900), report_date=date(2026, 1, 12)),
]


def read_stored_totals(warehouse):
    return read_hourly(warehouse, CURTAILMENT).select(
        "timestamp", "total_curtailed_mwh"
    )


def test_merge_upserts_latest_revision_per_day_and_is_idempotent(spark, warehouse):
    revisions.store_revisable(warehouse, feed(spark, "curtailment_reports", REPORTS))
    merge_cases = [
        (REVISIONS, {"replaced": 2, "inserted": 1}),
        (REVISIONS, {"kept": 3}),
        (REVISIONS[:1], {"kept": 1}),
    ]
    for rows, expected_day_counts in merge_cases:
        assert (
            revisions.merge_revisions(
                warehouse, feed(spark, "curtailment_revisions", rows)
            )
            == expected_day_counts
        )
        assert_rows_equal(
            read_stored_totals(warehouse), [(hour(12), 6), (hour(36), 3), (hour(60), 7)]
        )


def test_failed_merge_leaves_table_unchanged(spark, warehouse, monkeypatch):
    revisions.store_revisable(warehouse, feed(spark, "curtailment_reports", REPORTS))
    failing_predicate = raise_error(lit("executor lost")).isNull()
    monkeypatch.setattr(
        revisions,
        "apply_whole_revisions",
        lambda current_df, _: current_df.filter(failing_predicate),
    )
    with pytest.raises(PySparkException, match="executor lost"):
        revisions.merge_revisions(
            warehouse, feed(spark, "curtailment_revisions", REVISIONS)
        )
    assert_rows_equal(
        read_stored_totals(warehouse),
        [(row["interval_start"], row["curtailment_mwh"]) for row in REPORTS],
    )


def test_merge_rejects_table_without_report_dates(spark, warehouse):
    store_hourly(warehouse, CURTAILMENT, curtailment(spark, {hour(0): 1}))
    with pytest.raises(SchemaMismatchError, match="store_revisable"):
        revisions.merge_revisions(
            warehouse, feed(spark, "curtailment_revisions", REVISIONS)
        )
