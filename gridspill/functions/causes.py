"""Curtailment cause classification: line congestion (transmission) or supply exceeding demand (oversupply)."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, try_divide, when

TRANSMISSION = "transmission"
OVERSUPPLY = "oversupply"

# Lowercased reason labels from the operator's reports.
TRANSMISSION_REASON = "local"
OVERSUPPLY_REASON = "system"


def cause_from_reason(reason: Column | str = "curtailment_reason") -> Column:
    """Map a reported reason to its cause, ignoring case; null for padded, unknown and missing reasons."""
    label = lower(reason)
    return when(label == TRANSMISSION_REASON, TRANSMISSION).when(
        label == OVERSUPPLY_REASON, OVERSUPPLY
    )


def transmission_share(
    transmission: Column | str = "transmission_mwh",
    curtailed: Column | str = "total_curtailed_mwh",
) -> Column:
    """Return the fraction of curtailed energy caused by congestion, or null if nothing was curtailed."""
    return try_divide(transmission, curtailed)


def dominant_cause(share: Column) -> Column:
    """Return transmission if its share exceeds 0.5, otherwise oversupply (including when the share is null)."""
    return when(share > 0.5, TRANSMISSION).otherwise(OVERSUPPLY)
