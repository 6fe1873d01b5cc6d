"""End-to-end tests for the 48-hour forecast in daily refresh, standalone and streaming jobs."""

import math
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet
import pytest

from gridspill.defaults import TODAY
from gridspill.functions.clock import add_hours, utc_midnight
from gridspill.plans import forecast
from tests.builders import curtailment, hour
from tests.comparison import assert_rows_equal

FORECAST_ORIGIN = utc_midnight(TODAY)


def test_archive_forecast_overwrites_only_matching_origin(spark, warehouse):
    yesterday = TODAY - timedelta(days=1)
    for day, mwh in ((yesterday, 1), (TODAY, 2), (TODAY, 3)):
        forecast.archive_forecast(
            warehouse, curtailment(spark, {FORECAST_ORIGIN: mwh}), day
        )
    archive = warehouse.read(forecast.FORECAST_ARCHIVE).select(
        "origin", "total_curtailed_mwh"
    )
    assert_rows_equal(archive, [(utc_midnight(yesterday), 1), (FORECAST_ORIGIN, 3)])
