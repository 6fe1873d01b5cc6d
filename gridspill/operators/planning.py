"""Planning analyses for siting new transmission lines, battery storage and flexible demand."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnan,
    lit,
    percentile_approx,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from gridspill.defaults import LOCAL_TIMEZONE
from gridspill.functions.causes import (
    TRANSMISSION,
    dominant_cause,
    cause_from_reason,
    transmission_share,
)
from gridspill.functions.clock import is_weekend, local_date, local_hour
from gridspill.functions.geo import has_coordinates
from gridspill.functions.measures import (
    round_for_comparison,
    correlation,
    fraction_where,
    nan_to_null,
    total,
    sum_columns,
)
from gridspill.operators.capacity import is_in_service
from gridspill.operators.curtailment import with_grid
from gridspill.operators.selection import rank_per_key, top_per_key, with_key_totals
from gridspill.operators.spatial import with_cluster
from gridspill.operators.timeseries import join_hours
from gridspill.session import materialize

# Limits the quantile rank error to 1 / 2000 of a region's row count.
_QUANTILE_ACCURACY = 2000

# The theta sketch is exact up to 2^14 distinct plants, with a standard error of 0.8% above that.
_SKETCH_LOG_ENTRIES = 14


def rank_bottlenecks(
    curtailment: DataFrame, regions: DataFrame, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return each region's energy lost to congestion, congested hours and days, and share and rank within its grid."""
    daily_totals = curtailment.groupBy(
        "region", local_date("timestamp", zone).alias("day")
    ).agg(
        *sum_columns("transmission_mwh"),
        count_if(_is_congested()).alias("congested_hours"),
    )
    regional_totals = daily_totals.groupBy("region").agg(
        *sum_columns("transmission_mwh"),
        F.sum("congested_hours").alias("congested_hours"),
        count_if(col("congested_hours") > 0).alias("congested_days"),
    )
    order_by = [round_for_comparison("transmission_mwh").desc(), "region"]
    ranked_df = rank_per_key(
        with_grid(regional_totals, regions), ["grid"], order_by, "grid_rank"
    )
    return with_key_totals(
        ranked_df, ["grid"], "region", F.sum, grid_mwh="transmission_mwh"
    ).select(
        "grid",
        *regional_totals.columns,
        try_divide("transmission_mwh", "grid_mwh").alias("grid_share"),
        "grid_rank",
    )


def rank_storage_sites(
    reports: DataFrame, plants: DataFrame, regions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` plants in each grid by curtailed energy per installed megawatt."""
    plant_totals = (
        _filter_curtailed_plants(reports)
        .filter(col("interval_start").isNotNull())
        .groupBy("plant_id")
        .agg(
            F.sum("curtailment_mwh").alias("curtailed_mwh"),
            count_distinct("report_date").alias("curtailed_days"),
        )
    )
    plant_capacity = plants.filter(nan_to_null("nameplate_mw") > 0).select(
        "plant_id", "region", "nameplate_mw"
    )
    candidates = with_grid(plant_capacity.join(plant_totals, "plant_id"), regions)
    candidates = candidates.withColumn(
        "mwh_per_mw", try_divide("curtailed_mwh", "nameplate_mw")
    )
    top_sites = top_per_key(
        candidates,
        ["grid"],
        [round_for_comparison("mwh_per_mw").desc(), "plant_id"],
        top_n,
        "site_rank",
    )
    return top_sites.select(
        "grid",
        "site_rank",
        *plant_capacity.columns,
        "curtailed_mwh",
        "curtailed_days",
        "mwh_per_mw",
    )


def rank_demand_shift_hours(
    curtailment: DataFrame, top_n: int = 3, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return the top local hours by mean oversupply per region and day type. Load shifting cannot fix congestion."""
    hourly_stats = curtailment.groupBy(
        "region",
        is_weekend(local_date("timestamp", zone)).alias("is_weekend"),
        local_hour("timestamp", zone).alias("hour"),
    ).agg(
        count("*").alias("observed_hours"),
        avg("oversupply_mwh").alias("mean_oversupply_mwh"),
        fraction_where(col("oversupply_mwh") > 0).alias("oversupply_frequency"),
    )
    keys = ["region", "is_weekend"]
    mean_mwh = col("mean_oversupply_mwh")
    top_hours = top_per_key(
        hourly_stats.filter(mean_mwh > 0),
        keys,
        [round_for_comparison(mean_mwh).desc(), "hour"],
        top_n,
        "hour_rank",
    )
    return top_hours.select(
        *keys, "hour_rank", "hour", "observed_hours", mean_mwh, "oversupply_frequency"
    )


def build_region_map(
    curtailment: DataFrame, plants: DataFrame, regions: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each region's centroid weighted by operating capacity, curtailment per megawatt and dominant cause."""
    weight = when(has_coordinates(), col("nameplate_mw"))
    coordinates = ("latitude", "longitude")
    centroid = [
        try_divide(F.sum(weight * col(name)), F.sum(weight)).alias(name)
        for name in coordinates
    ]
    regional_capacity = (
        plants.filter(
            (nan_to_null("nameplate_mw") > 0) & is_in_service(lit(as_of_date))
        )
        .groupBy("region")
        .agg(*centroid, F.sum("nameplate_mw").alias("capacity_mw"))
    )
    regional_totals = curtailment.groupBy("region").agg(
        total("total_curtailed_mwh").alias("curtailed_mwh"),
        *sum_columns("transmission_mwh"),
    )
    joined_df = (
        regions.select("region", "grid")
        .join(regional_capacity, "region", "left")
        .join(regional_totals, "region", "left")
    )
    derived_columns = {
        "mwh_per_mw": try_divide("curtailed_mwh", "capacity_mw"),
        "type": when(
            col("curtailed_mwh") > 0,
            dominant_cause(transmission_share(curtailed="curtailed_mwh")),
        ),
    }
    return (
        joined_df.fillna(0.0, ["capacity_mw", "curtailed_mwh"])
        .withColumns(derived_columns)
        .drop("transmission_mwh")
    )


def compare_zones(curtailment: DataFrame, regions: DataFrame) -> DataFrame:
    """For each pair of zones in a grid, compute the curtailment correlation and count the hours with different causes.

    Returns one row per pair, so it is intended for grids with few zones. The self-join key is grid and timestamp, which
    spreads each grid across partitions, and the joined rows are partially aggregated before the next shuffle.
    """
    zone = struct(
        "region",
        col("total_curtailed_mwh").alias("mwh"),
        _is_congested().alias("congested"),
    )
    hourly_df = with_grid(curtailment, regions).select(
        "grid", "timestamp", zone.alias("zone")
    )
    a, b = col("a.zone"), col("b.zone")
    both_curtailed = (a["mwh"] > 0) & (b["mwh"] > 0)
    return (
        join_hours(hourly_df.alias("a"), hourly_df.alias("b"), keys=["grid"])
        .filter(a["region"] < b["region"])
        .groupBy("grid", a["region"].alias("region_a"), b["region"].alias("region_b"))
        .agg(
            count("*").alias("shared_hours"),
            count_if(both_curtailed).alias("both_curtailed_hours"),
            count_if(both_curtailed & (a["congested"] != b["congested"])).alias(
                "opposite_cause_hours"
            ),
            correlation(a["mwh"], b["mwh"]).alias("correlation"),
        )
    )


def find_pockets(
    reports: DataFrame, plants: DataFrame, link_km: float = 10.0
) -> DataFrame:
    """Assign each congested plant to a pocket: a single-linkage cluster of nearby congested plants in its region."""
    congestion = (
        reports.filter(
            col("interval_start").isNotNull() & (cause_from_reason() == TRANSMISSION)
        )
        .groupBy("plant_id")
        .agg(F.sum(nan_to_null("curtailment_mwh")).alias("transmission_mwh"))
        .filter(col("transmission_mwh") > 0)
    )
    plant_locations = plants.filter(has_coordinates()).select(
        "plant_id", "region", "latitude", "longitude"
    )
    clustered_df = with_cluster(
        materialize(plant_locations.join(congestion, "plant_id")), "plant_id", link_km
    )
    members = clustered_df.select(
        "plant_id", "region", "transmission_mwh", col("cluster").alias("pocket_id")
    )
    pocket_measures = {"pocket_plants": lit(1), "pocket_mwh": "transmission_mwh"}
    return with_key_totals(
        materialize(members), ["pocket_id"], "plant_id", F.sum, **pocket_measures
    )


def power_quantiles(reports: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum of plant-level curtailed power per region."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "curtailment_mw",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        reports.filter(_is_positive("curtailment_mw"))
        .groupBy("region")
        .agg(
            count("*").alias("readings"),
            *(
                estimates[index].alias(f"p{percentile}_mw")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("curtailment_mw").alias("max_mw"),
        )
    )


def count_curtailed_plants(reports: DataFrame, regions: DataFrame) -> DataFrame:
    """Estimate the daily and trailing 7-day distinct counts of curtailed plants per grid and report date.

    Builds a bounded-size theta sketch per region and day, then unions the sketches by grid and 7-day window.
    """
    regional_sketches = (
        _filter_curtailed_plants(reports)
        .withColumnRenamed("curtailment_mwh", "curtailed_mwh")
        .groupBy("region", col("report_date").alias("day"))
        .agg(
            *sum_columns("curtailed_mwh"),
            theta_sketch_agg("plant_id", _SKETCH_LOG_ENTRIES).alias("plants"),
        )
    )
    sketch_union = theta_union_agg("plants", _SKETCH_LOG_ENTRIES)
    grid_sketches = (
        with_grid(regional_sketches, regions)
        .groupBy("grid", "day")
        .agg(*sum_columns("curtailed_mwh"), sketch_union.alias("plants"))
    )
    is_report_date = col("days_later") == 0
    return (
        grid_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("grid", date_add("day", "days_later").alias("report_date"))
        .agg(
            F.max(when(is_report_date, col("curtailed_mwh"))).alias("curtailed_mwh"),
            F.max(when(is_report_date, theta_sketch_estimate("plants"))).alias(
                "plants_day"
            ),
            theta_sketch_estimate(sketch_union).alias("plants_7d"),
        )
        .filter(col("plants_day").isNotNull())
    )


def _is_congested() -> Column:
    """Return whether an hour has curtailment with transmission as the dominant cause."""
    return (col("total_curtailed_mwh") > 0) & (
        dominant_cause(transmission_share()) == TRANSMISSION
    )


def _is_positive(col_name: str) -> Column:
    """Test for > 0, excluding NaN, which Spark orders above all numbers. A plain comparison allows filter pushdown."""
    return (col(col_name) > 0) & ~isnan(col_name)


def _filter_curtailed_plants(reports: DataFrame) -> DataFrame:
    return reports.filter(col("plant_id").isNotNull() & _is_positive("curtailment_mwh"))
