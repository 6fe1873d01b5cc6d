import random
from collections import defaultdict
from datetime import date

from gridspill.operators.battery import simulate_batteries
from tests.builders import HOUR, PACIFIC, curtailment, hour, utc
from tests.comparison import assert_rows_equal


def simulate_reference_battery(totals: dict, power_mw: int) -> list[tuple]:
    state_of_charge = 0.0
    monthly_stats = defaultdict(lambda: [0.0] * 4)
    for step in range((max(totals) - min(totals)) // HOUR + 1):
        timestamp = min(totals) + step * HOUR
        local_time = timestamp.astimezone(PACIFIC)
        curtailed = max(totals.get(timestamp, 0), 0)
        charged = min(curtailed, power_mw, 4 * power_mw - state_of_charge)
        discharged = (
            min(power_mw, state_of_charge)
            if not curtailed and 16 <= local_time.hour <= 22
            else 0
        )
        state_of_charge += charged - discharged
        stats = monthly_stats[local_time.date().replace(day=1)]
        stats[:] = (
            stats[0] + curtailed,
            stats[1] + charged,
            stats[2] + discharged,
            state_of_charge,
        )
    return [
        ("A", power_mw, month, *sums, sums[1] / sums[0] if sums[0] else None)
        for month, sums in monthly_stats.items()
    ]


def test_per_month_simulation_matches_sequential_reference(spark):
    rng = random.Random(3)
    hour_offsets = [
        offset
        for offset in (*range(-1700, 600), *range(1500, 2200))
        if rng.random() < 0.9
    ]
    totals = {
        hour(offset): rng.choice([0, -3, *[rng.uniform(0, 90)] * 7])
        for offset in hour_offsets
    }
    result_df = simulate_batteries(curtailment(spark, totals | {hour(0.5): 1e6}))
    assert_rows_equal(
        result_df,
        [
            row
            for power_mw in (10, 50, 250)
            for row in simulate_reference_battery(totals, power_mw)
        ],
    )


def test_state_of_charge_carries_over_to_month_without_curtailment(spark):
    last_evening = utc("2026-02-01T05:00")
    totals = {
        last_evening: 9,
        last_evening + HOUR: 1,
        last_evening + 2 * HOUR: 9,
        last_evening + 5 * HOUR: 0,
    }
    result_df = simulate_batteries(
        curtailment(spark, totals), powers_mw=[4], storage_hours=1.5, evening=(1, 1)
    )
    expected = [
        ("A", 4, date(2026, 1, 1), 19, 6, 0, 6, 6 / 19),
        ("A", 4, date(2026, 2, 1), 0, 0, 4, 2, None),
    ]
    assert_rows_equal(result_df, expected)
