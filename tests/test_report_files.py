from datetime import date
from pathlib import Path

import pytest
from gridspill.session import session_settings
from gridspill.sources.report_files import (
    validate_reports,
    land_reports,
    read_landed_reports,
)
from tests.builders import feed, hour, make_report_file
from tests.comparison import assert_rows_equal, collect_rows

THREE_AM = "2026-03-08 03:00:00-07:00"
LOAD_HEADER = "Interval Start,Load"
CURTAILMENT_HEADER = "Interval Start,Curtailment Reason,Curtailment MWH"

# Synthetic reports, including deliberately malformed ones.
LOAD_REPORT_CASES = [
    (LOAD_HEADER, "ok", 0),
    (f"\n{LOAD_HEADER}\r\n\r\n{THREE_AM},-1.5\n{THREE_AM},-1.5\n,\n", "ok", 3),
    (f"Note,Note,Load,Interval Start\njunk,,1,{THREE_AM}", "ok", 1),
    (None, "empty", None),
    ("\r\n\n", "empty", None),
    ("<html>Try again</html>", "bad_header", None),
    ("Interval Start,load", "bad_header", None),
    ("Interval Start, Load", "bad_header", None),
    (f"{LOAD_HEADER},Load\n1", "bad_header", None),
    (f"{LOAD_HEADER}\njunk,junk\n{THREE_AM}", "ragged", None),
    (f'{LOAD_HEADER}\n{THREE_AM},"1,5"', "ragged", None),
    (f"{LOAD_HEADER}\n{THREE_AM},NaN", "bad_value", None),
    (f"{LOAD_HEADER}\n{THREE_AM},1\r", "bad_value", None),
    (f"{LOAD_HEADER}\n2026-02-30 03:00:00-07:00,1", "bad_value", None),
]


def test_validate_reports_assigns_first_matching_status(spark):
    files = [
        make_report_file(file_id, body)
        for file_id, (body, _, _) in enumerate(LOAD_REPORT_CASES)
    ]
    files += [
        make_report_file(-1, LOAD_HEADER, http_status=None),
        make_report_file(-2, LOAD_HEADER, feed="prices"),
    ]
    validated_df = validate_reports(feed(spark, "report_files", files)).select(
        "body", "status", "data_lines"
    )
    assert collect_rows(validated_df) == [
        *LOAD_REPORT_CASES,
        (LOAD_HEADER, "http_error", None),
        (LOAD_HEADER, "bad_header", None),
    ]


def test_landed_reports_round_trip_partitioned_by_feed_region_and_date(spark, tmp_path):
    regions = [
        "007",
        "a/b",
        "Zoné",
        "",
        "A",
        "a",
        "50% +*",
        *(f"R{index}" for index in range(20)),
    ]
    files = feed(
        spark,
        "report_files",
        [
            make_report_file(n, f"{LOAD_HEADER}\r", region=name)
            for n, name in enumerate(regions)
        ],
    )
    land_reports(files, str(tmp_path / "landed"))
    assert_rows_equal(read_landed_reports(spark, str(tmp_path / "landed")), files)
    assert len(
        list(tmp_path.glob("landed/feed=load/region=*/report_date=2026-03-08"))
    ) == len(regions)


def test_single_task_writes_all_date_partitions_of_a_region(spark, tmp_path):
    files = feed(
        spark,
        "report_files",
        [
            make_report_file(day, LOAD_HEADER, report_date=date(2026, 3, day))
            for day in range(1, 9)
        ],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        land_reports(files, str(tmp_path / "landed"))
    assert (
        len({file.name.split("-")[1] for file in tmp_path.rglob("part-*.parquet")}) == 1
    )
