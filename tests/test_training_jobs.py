"""Test training jobs on a synthetic fleet where all solar output from irradiance above 300 W/m² is curtailed."""

import json
import math
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from gridspill.models.regional import fit_ridge_per_region
from gridspill.plans.grid_data import GridData
from gridspill.session import materialize
from gridspill.sources.schemas import WEATHER_MEASURES
from tests.builders import (
    CURTAILMENT_SCHEMA,
    curtailment,
    make_df,
    hour,
    make_plant,
    write_feeds,
)
from tests.comparison import assert_rows_equal, collect_rows

# Installed capacity (MW) and hours of history per region. "unregistered" has no rows in the plant registry.
FLEET = {
    "small": (10, range(2200)),
    "large": (5000, range(2200)),
    "young": (300, range(1800, 2200)),
    "closed": (50, range(400)),
    "idle": (0, range(2200)),
    "unregistered": (20, range(2200)),
}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory) -> GridData:
    rng = random.Random(11)
    daily_peaks = [rng.uniform(200, 1000) for _ in range(100)]
    irradiance = [
        max(0.0, math.sin(math.pi * (offset % 24) / 12)) * daily_peaks[offset // 24]
        for offset in range(2200)
    ]
    region_hours = [
        (region, offset, mw)
        for region, (mw, offsets) in FLEET.items()
        for offset in offsets
        if offset != 500
    ]

    curtailment_rows = [
        (region, hour(n), max(irradiance[n] - 300, 0) * mw / 1000 - (n == 600), 0, 0)
        for region, n, mw in region_hours
    ]
    generation_rows = [
        (
            region,
            hour(n),
            min(irradiance[n], 300) * mw / 1000,
            None if n == 700 else 0,
            mw,
        )
        for region, n, mw in region_hours
    ]
    weather_rows = [
        (1, hour(offset), value, 3, 15, 0) for offset, value in enumerate(irradiance)
    ]
    rows_by_schema = {
        CURTAILMENT_SCHEMA: curtailment_rows,
        "region string, timestamp timestamp, solar_mwh double, wind_mwh double, demand_mwh double": generation_rows,
        "point_id bigint, timestamp timestamp, "
        + ", ".join(f"{name} double" for name in WEATHER_MEASURES): weather_rows,
    }
    data_dir = write_feeds(
        tmp_path_factory.mktemp("fleet"),
        grid_regions=[(region, "G", 1) for region in FLEET],
        plants=[
            make_plant(mw, mw, region=region)
            for region, (mw, _) in FLEET.items()
            if region != "unregistered"
        ],
    )
    return GridData(
        spark,
        data_dir,
        *(
            materialize(make_df(spark, schema, rows))
            for schema, rows in rows_by_schema.items()
        ),
    )


def read_saved_json(warehouse, name: str) -> list[dict]:
    files = sorted(Path(warehouse.location(name)).glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def expected_training_hours(after: int, until: int) -> list[tuple[str, int]]:
    """Return (region, hour offset) pairs in (after, until] with a week of history, a 24-hour lag and non-null wind."""
    with_history = [
        (region, offset)
        for region, (_, offsets) in FLEET.items()
        for offset in offsets[168:]
    ]
    return [
        (region, offset)
        for region, offset in with_history
        if after < offset <= until and offset not in (500, 524, 700)
    ]


def compute_baseline_mae(fleet: GridData, region_hours: list[tuple[str, int]]) -> float:
    totals = {
        (region, timestamp): mwh
        for region, timestamp, mwh, *_ in collect_rows(fleet.curtailment())
    }
    return np.mean(
        [
            abs(totals[region, hour(n)] - totals[region, hour(n - 24)])
            for region, n in region_hours
        ]
    )


def test_ridge_fit_matches_augmented_least_squares(spark):
    rng = np.random.default_rng(4)
    x = rng.normal([0, 500], [1, 80], size=(40, 2))
    y = rng.normal(size=40)
    x_augmented = np.vstack(
        [x - x.mean(axis=0), np.diag(x.std(axis=0)) * math.sqrt(0.5 * len(y))]
    )
    weights = np.linalg.lstsq(x_augmented, np.append(y - y.mean(), [0, 0]))[0]

    rows = [("A", hour(i), *x[i], y[i]) for i in range(len(y))]
    training_df = make_df(
        spark, "region string, timestamp timestamp, a double, b double, y double", rows
    )
    model_df = fit_ridge_per_region(
        training_df, [col("a"), col("b"), lit(7)], "y", fewest_rows=40, penalty=0.5
    )

    assert_rows_equal(
        model_df.select("intercept", "weights"),
        [(y.mean() - x.mean(axis=0) @ weights, [*weights, 0])],
    )
