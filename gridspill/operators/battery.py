"""Simulate how much curtailed energy a battery would have captured.

The state of charge (SoC) is updated hourly as ``soc = clamp(soc + requested_change, 0, capacity)``. Any number of these
steps composes into a single shift and clamp. Each month is therefore reduced independently to three numbers, which
determine every month's initial SoC, so no task has to scan more than a month of hours in sequence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from gridspill.defaults import LOCAL_TIMEZONE
from gridspill.functions.clock import is_whole_hour, local_hour, local_month
from gridspill.functions.measures import ratio_if_positive
from gridspill.operators.history import EVENING
from gridspill.operators.timeseries import REGION_HOUR_KEY, fill_missing_hours

POWERS_MW = (10, 50, 250)
STORAGE_HOURS = 4.0


def simulate_batteries(
    curtailment: DataFrame,
    powers_mw: Sequence[int] = POWERS_MW,
    storage_hours: float = STORAGE_HOURS,
    evening: tuple[int, int] = EVENING,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Return the energy offered, charged and discharged, and the final SoC, per region, battery and local month.

    Each battery is simulated independently, is lossless and starts empty at its region's first whole hour. It charges
    whenever energy is curtailed and otherwise discharges during the local ``evening`` hours, limited by its rated
    power. Missing hours are treated as zero curtailment.
    """
    whole_hours = curtailment.filter(is_whole_hour("timestamp")).select(
        *REGION_HOUR_KEY, "total_curtailed_mwh"
    )
    surplus = greatest("total_curtailed_mwh", lit(0.0))
    hour = struct(
        "timestamp",
        surplus.alias("offer"),
        local_hour("timestamp", zone).between(*evening).alias("evening"),
    )
    monthly = (
        fill_missing_hours(whole_hours)
        .groupBy("region", local_month("timestamp", zone).alias("month"))
        .agg(
            F.sum(surplus).alias("offered_mwh"),
            sort_array(collect_list(hour)).alias("hours"),
        )
        .withColumn("power_mw", explode(lit(sorted(set(powers_mw))).cast("array<int>")))
    )

    power = col("power_mw")
    capacity = col("power_mw") * float(storage_hours)
    zero = lit(0.0)

    def requested_change(hour: Column) -> Column:
        return (
            when(hour["offer"] > 0, least(hour["offer"], power))
            .when(hour["evening"], -power)
            .otherwise(0.0)
        )

    def simulate_hour(state: Column, hour: Column) -> Column:
        change = _clamp(
            requested_change(hour), -state["stored_mwh"], capacity - state["stored_mwh"]
        )
        charged = state["charged_mwh"] + greatest(change, zero)
        discharged = state["discharged_mwh"] + greatest(-change, zero)
        return _battery_state(charged, discharged, state["stored_mwh"] + change)

    def simulate_month(initial_soc: Column) -> Column:
        return aggregate(
            "hours", _battery_state(zero, zero, initial_soc), simulate_hour
        )

    def apply_transition(soc: Column, month: Column) -> Column:
        return _clamp(soc + month["shift"], month["from_empty"], month["from_full"])

    transition = struct(
        aggregate("hours", zero, lambda acc, hour: acc + requested_change(hour)).alias(
            "shift"
        ),
        simulate_month(zero)["stored_mwh"].alias("from_empty"),
        simulate_month(capacity)["stored_mwh"].alias("from_full"),
    )
    window = (
        Window.partitionBy("region", "power_mw")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_history = monthly.withColumn("effect", transition).withColumn(
        "earlier", collect_list("effect").over(window)
    )
    simulated = with_history.withColumn(
        "outcome", simulate_month(aggregate("earlier", zero, apply_transition))
    )
    share = ratio_if_positive(col("outcome.charged_mwh"), col("offered_mwh")).alias(
        "capture_share"
    )
    return simulated.select(
        "region", "power_mw", "month", "offered_mwh", "outcome.*", share
    )


def _battery_state(charged: Column, discharged: Column, stored: Column) -> Column:
    return struct(
        charged.alias("charged_mwh"),
        discharged.alias("discharged_mwh"),
        stored.alias("stored_mwh"),
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)
