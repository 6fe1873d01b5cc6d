"""Training jobs join hourly tables on their existing region partitioning instead of shuffling them by hour."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from gridspill.defaults import TODAY
from gridspill.operators.features import TARGET
from gridspill.plans import analysis, forecast
from gridspill.plans.grid_data import GridData
from gridspill.session import session_settings
from tests.builders import (
    curtailment,
    make_daily_row,
    hour,
    make_payload,
    make_report,
    make_weather_body,
    write_feeds,
)
from tests.comparison import assert_rows_equal, get_physical_plan, get_shuffle_keys


class TrainingFrameCaptured(Exception):
    """Raised to capture a training DataFrame and its shuffle count before the job writes it."""


def count_shuffles(df) -> int:
    return get_physical_plan(df.select("*")).count(") Exchange")


@pytest.fixture
def shuffles_saved(spark, monkeypatch) -> Callable[..., int]:
    """Run a job until it writes its training DataFrame and count the shuffles saved over Spark's default plan."""
    original_write = DataFrameWriter.parquet

    def capture_training_frame(writer, *args, **kwargs) -> None:
        if TARGET in writer._df.columns:
            raise TrainingFrameCaptured(writer._df, count_shuffles(writer._df))
        original_write(writer, *args, **kwargs)

    def run(job: Callable, *args) -> int:
        original_conf = spark.conf.getAll
        with pytest.raises(TrainingFrameCaptured) as exc_info:
            job(*args)
        assert spark.conf.getAll == original_conf
        training_df, job_shuffle_count = exc_info.value.args
        return count_shuffles(training_df) - job_shuffle_count

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_training_frame)
    return run


def test_forecast_joins_reuse_series_partitioning(spark, small_feeds, shuffles_saved):
    assert shuffles_saved(forecast.curtailment_forecast_48h, spark, small_feeds) > 0


def test_materialized_weather_has_only_representative_points_without_duplicates(
    spark, tmp_path
):
    payloads = [
        make_payload(point, make_weather_body([hour(0)], point), point_id=point)
        for point in (1, 2)
    ]
    raw = GridData(
        spark,
        write_feeds(
            tmp_path,
            weather_payloads=payloads,
            grid_regions=[("A", "G", 1), ("B", "G", 1)],
        ),
    )
    materialized = raw.materialized()
    assert_rows_equal(materialized.weather().select("point_id"), [(1,)])
    assert_rows_equal(
        materialized.regional_weather().select("region", "temp_c"), [("A", 1), ("B", 1)]
    )
    assert_rows_equal(materialized.regional_weather(), raw.regional_weather())


def test_forecast_accuracy_joins_reuse_series_partitioning(
    spark, small_feeds, shuffles_saved
):
    assert shuffles_saved(forecast.forecast_accuracy_48h, spark, small_feeds) > 0


def test_materialization_writes_each_series_to_one_file(spark, tmp_path):
    hours = [hour(offset) for offset in range(72)]
    data_dir = write_feeds(
        tmp_path,
        curtailment_reports=[make_report(start, 1) for start in hours],
        weather_payloads=[make_payload(1, make_weather_body(hours))],
        grid_regions=[("A", "G", 1)],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        materialized = GridData(spark, data_dir).materialized()
    for df in (materialized.curtailment(), materialized.weather()):
        assert_rows_equal(
            df.groupBy(col("_metadata.file_path")).count().select("count"), [(72,)]
        )


def test_only_last_day_of_weather_is_joined_to_regions_and_older_values_fill_gaps(
    spark, tmp_path
):
    old_body = make_weather_body([hour(offset) for offset in range(48)], 1)
    recent_body = make_weather_body(
        [hour(960), hour(961), hour(9600)], 2, temperature_2m=[2, None, 99]
    )
    payloads = [make_payload(1, old_body), make_payload(2, recent_body)]
    regions = [("A", "G", 1), ("B", "G", 1)]
    raw = GridData(
        spark, write_feeds(tmp_path, weather_payloads=payloads, grid_regions=regions)
    )
    future_df = curtailment(
        spark, {hour(2400 + offset): offset for offset in range(3)}, "B"
    )
    for data in (raw, raw.materialized()):
        assert data.last_regional_weather(TODAY).count() == 2 * 24
        filled_df = forecast.fill_missing_weather(future_df, data, TODAY)
        expected = [(hour(2400), 2, 2), (hour(2401), 1, 2), (hour(2402), 1, 1)]
        assert_rows_equal(
            filled_df.select("timestamp", "temp_c", "cloud_cover_pct"), expected
        )


def test_correlation_joins_reuse_series_partitioning(spark, small_feeds, written_plans):
    original_conf = spark.conf.getAll
    correlations_df = analysis.feature_correlations(spark, small_feeds)
    plan = "".join([*written_plans, get_physical_plan(correlations_df)])
    # Only the raw report aggregation shuffles by hour; none of the joins do.
    assert get_shuffle_keys(plan).count(("region", "timestamp")) == 1
    assert "covar_pop" not in written_plans[0]
    for bottleneck in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
        "EvalPython",
    ):
        assert bottleneck not in plan
    assert spark.conf.getAll == original_conf


def test_correlations_skip_null_keys_deduplicate_hours_and_handle_empty_input(
    spark, tmp_path
):
    timestamps = [hour(offset) for offset in range(200)]
    keys = [
        (region, offset, start)
        for region in ("A", None)
        for offset, start in enumerate([*timestamps, None])
    ] * 2
    rows = [
        make_daily_row(
            start,
            region=region,
            curtailment_mwh=offset,
            solar_mw=-offset,
            wind_mw=1,
            load_mw=1,
        )
        for region, offset, start in keys
    ]
    data_dir = write_feeds(
        tmp_path / "odd",
        curtailment_reports=rows,
        fuel_mix=rows,
        load_readings=rows,
        weather_payloads=[make_payload(1, make_weather_body(timestamps))] * 2
        + [make_payload(2, None), make_payload(3, "")],
        grid_regions=[("A", "G", 1), (None, "G", 1)],
    )
    correlations_df = analysis.feature_correlations(spark, data_dir)
    assert_rows_equal(
        correlations_df.groupBy("region", "hours").count(), [("A", 200 - 168, 55)]
    )
    assert_rows_equal(
        correlations_df.filter(
            f"column_a = 'solar_mwh' AND column_b = '{TARGET}'"
        ).select("correlation"),
        [(-1,)],
    )
    assert analysis.feature_correlations(
        spark, write_feeds(tmp_path / "empty")
    ).isEmpty()
