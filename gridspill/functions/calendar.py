"""Calendar features derived from a timestamp."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, weekday

from gridspill.defaults import LOCAL_TIMEZONE
from gridspill.functions.clock import Zone, is_weekend, local_date, local_hour

CALENDAR_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "month",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
)

_CYCLIC_DECIMALS = 9


def cyclical_encoding(position: Column, period: int) -> tuple[Column, Column]:
    """Encode an integer position in a cycle as sine and cosine, so that hour 23 is adjacent to hour 0.

    There are only ``period`` distinct positions, so values are precomputed and looked up for each row.
    """
    angles = [2 * math.pi * step / period for step in range(period)]

    def build_lookup(trig_func) -> Column:
        values = [round(trig_func(angle), _CYCLIC_DECIMALS) or 0.0 for angle in angles]
        return lit(values)[pmod(position, lit(period))]

    return build_lookup(math.sin), build_lookup(math.cos)


def calendar_columns(
    timestamp: Column | str = "timestamp", zone: Zone = LOCAL_TIMEZONE
) -> dict[str, Column]:
    """Return the ``CALENDAR_FEATURES`` columns in local time. Monday is day 0 and January is month 1."""
    hour = local_hour(timestamp, zone)
    day = local_date(timestamp, zone)
    month = F.month(day)
    columns = (
        hour,
        weekday(day),
        is_weekend(day),
        month,
        *cyclical_encoding(hour, 24),
        *cyclical_encoding(month, 12),
    )
    return dict(zip(CALENDAR_FEATURES, columns, strict=True))
