"""Check that approximation and sampling jobs stay within their error bounds of the exact result."""

import math

from pyspark.sql.functions import col, date_from_unix_date, lit

from gridspill.operators.planning import count_curtailed_plants
from gridspill.operators.signal import sample_hours
from gridspill.plans.analysis import scatter_sample
from gridspill.plans.planning import (
    curtailed_plants_approx,
    curtailment_quantiles_approx,
)
from tests.builders import curtailment, feed, hour
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows

POWER_VALUES_SQL = """
SELECT region, list(curtailment_mw ORDER BY curtailment_mw)
FROM curtailment_reports WHERE curtailment_mw > 0 AND NOT isnan(curtailment_mw) GROUP BY region
"""

EXACT_PLANT_COUNTS_SQL = """
WITH curtailing AS (
    SELECT grid, report_date, plant_id, sum(curtailment_mwh) AS mwh
    FROM curtailment_reports JOIN grid_regions USING (region)
    WHERE plant_id IS NOT NULL AND curtailment_mwh > 0 AND NOT isnan(curtailment_mwh)
    GROUP BY ALL)
SELECT grid, report_date, sum(mwh), count(*), (
    SELECT count(DISTINCT plant_id) FROM curtailing w
    WHERE w.grid = d.grid AND w.report_date BETWEEN d.report_date - 6 AND d.report_date)
FROM curtailing d GROUP BY grid, report_date
"""

SCATTER_POPULATION_SQL = """
-- uses: aligned_hours
SELECT region, timestamp, irradiance_w_m2, total_curtailed_mwh FROM aligned_hours WHERE irradiance_w_m2 IS NOT NULL
"""


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, awkward_feeds):
    values_by_region = dict(fetch_sql_rows(POWER_VALUES_SQL, awkward_feeds))
    estimates = collect_rows(curtailment_quantiles_approx(spark, awkward_feeds))
    assert {row[0] for row in estimates} == set(values_by_region)
    for region, count, *quantiles, max_value in estimates:
        values = values_by_region[region]
        assert (count, max_value) == (len(values), values[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                values[max(min_rank - 1, 0)]
                <= estimate
                <= values[min(max_rank, count - 1)]
            )


def test_approx_plant_counts_are_exact_at_low_cardinality(spark, awkward_feeds):
    assert_rows_equal(
        curtailed_plants_approx(spark, awkward_feeds),
        fetch_sql_rows(EXACT_PLANT_COUNTS_SQL, awkward_feeds),
    )


def test_large_plant_counts_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    reports = spark.range(200_000).select(
        lit("A").alias("region"),
        date_from_unix_date((col("id") % 2).cast("int")).alias("report_date"),
        col("id").alias("plant_id"),
        lit(1.0).alias("curtailment_mwh"),
    )
    regions = feed(spark, "grid_regions", [("A", "G", 1)])
    counts, counts_with_duplicates = (
        sorted(collect_rows(count_curtailed_plants(df, regions).drop("curtailed_mwh")))
        for df in (reports, reports.union(reports).repartition(3))
    )
    assert counts == counts_with_duplicates
    for (*_, daily_count, weekly_count), expected_weekly_count in zip(
        counts, (100_000, 200_000), strict=True
    ):
        assert math.isclose(daily_count, 100_000, rel_tol=0.03)
        assert math.isclose(weekly_count, expected_weekly_count, rel_tol=0.03)


def test_sample_depends_on_seed_not_partitioning(spark):
    hourly_df = curtailment(
        spark, {hour(offset): 0 for offset in range(99)}
    ).withColumn("irradiance_w_m2", lit(1.0))
    sample = sorted(collect_rows(sample_hours(hourly_df, 10, seed=1)))
    assert (
        sorted(collect_rows(sample_hours(hourly_df.repartition(3), 10, seed=1)))
        == sample
    )
    assert sorted(collect_rows(sample_hours(hourly_df, 10, seed=2))) != sample
