"""Curtailment analytics on Spark: locate, explain and forecast renewable energy curtailment on a power grid."""

__version__ = "0.1.0"
