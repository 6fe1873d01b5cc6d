"""Reports for planners and developers on where transmission lines, batteries and flexible demand would help most."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridspill.defaults import TODAY
from gridspill.operators import battery, planning
from gridspill.operators.history import EVENING
from gridspill.plans.grid_data import GridData, Source


def bottleneck_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each grid's regions by energy lost to congestion."""
    data = GridData.of(spark, source)
    return planning.rank_bottlenecks(data.curtailment(), data.regions(), zone=data.zone)


def storage_siting_ranking(
    spark: SparkSession, source: Source, sites: int = 10
) -> DataFrame:
    """Return the top battery sites in each grid, ranking plants by curtailed energy per installed megawatt."""
    data = GridData.of(spark, source)
    return planning.rank_storage_sites(
        data.reports(), data.plants(), data.regions(), sites
    )


def battery_storage_simulation(
    spark: SparkSession,
    source: Source,
    powers_mw: tuple[int, ...] = battery.POWERS_MW,
    storage_hours: float = battery.STORAGE_HOURS,
    evening: tuple[int, int] = EVENING,
) -> DataFrame:
    """Simulate how much curtailed energy batteries of several sizes would store and discharge, per region and month."""
    data = GridData.of(spark, source)
    return battery.simulate_batteries(
        data.curtailment(), powers_mw, storage_hours, evening, data.zone
    )


def demand_shift_hours(
    spark: SparkSession, source: Source, hours: int = 3
) -> DataFrame:
    """Return the best hours of day to shift each region's flexible demand into, for weekdays and weekends."""
    data = GridData.of(spark, source)
    return planning.rank_demand_shift_hours(data.curtailment(), hours, zone=data.zone)


def region_map_summary(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return each region's map location (from its plants as of yesterday), curtailment per megawatt and main cause."""
    data = GridData.of(spark, source)
    return planning.build_region_map(
        data.curtailed_amounts(),
        data.plants(),
        data.regions(),
        today - timedelta(days=1),
    )


def zone_cause_divergence(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how independently a grid's zones curtail and how often one is congested while another is oversupplied."""
    data = GridData.of(spark, source)
    return planning.compare_zones(data.curtailment(), data.regions())


def congestion_pockets(
    spark: SparkSession, source: Source, link_km: float = 10.0
) -> DataFrame:
    """Cluster congested plants within ``link_km`` of each other to locate bottlenecks inside a region."""
    data = GridData.of(spark, source)
    return planning.find_pockets(data.reports(), data.plants(), link_km)


def curtailment_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate quantiles of plant-level curtailed power in each region, for battery sizing."""
    return planning.power_quantiles(GridData.of(spark, source).reports())


def curtailed_plants_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate distinct count of curtailed plants in each grid, per day and over the trailing week."""
    data = GridData.of(spark, source)
    return planning.count_curtailed_plants(data.reports(), data.regions())
