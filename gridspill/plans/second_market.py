"""Pipeline for the European market, with its own feeds, tables and model, and a time zone per region.

Outputs are written to the ``second_market`` subdirectory of ``out_dir``, so both markets can share an output directory.
"""

from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gridspill.defaults import TODAY
from gridspill.functions.clock import local_hour, utc_midnight
from gridspill.models.forecaster import FORECAST_MWH, FULL_BOOSTING, Boosting
from gridspill.operators.generation import hourly_generation_load
from gridspill.operators.timeseries import REGION_HOUR_KEY, join_hours
from gridspill.plans import refresh
from gridspill.plans.grid_data import GridData
from gridspill.plans.stored import CURTAILMENT, GENERATION_LOAD, store_hourly
from gridspill.session import materialize
from gridspill.sources import european
from gridspill.sources.feeds import empty_feed, read_feed, require_rows
from gridspill.sources.quarantine import quarantine
from gridspill.sources.verdicts import filter_rejected
from gridspill.sources.warehouse import Warehouse

REDISPATCH_QUARANTINE = "redispatch_quarantine"


@dataclass(frozen=True, kw_only=True)
class EuropeanData(GridData):
    """Adapter exposing the European feeds through the ``GridData`` interface, limited to regions in ``settings``."""

    weather_feed: ClassVar[str] = "foreign_weather_payloads"

    settings: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "EuropeanData":
        settings_df = materialize(
            european.get_region_settings(read_feed(spark, data_dir, cls.weather_feed))
        )
        return cls(spark, data_dir, zone=col("time_zone"), settings=settings_df)

    def require_feeds(self) -> None:
        for feed_name in (european.GENERATION, european.LOAD):
            require_rows(self._readings().filter(col("feed") == feed_name), feed_name)

    def with_zone(self, df: DataFrame) -> DataFrame:
        return df.join(self.settings.select("region", "time_zone"), "region")

    def load_forecasts(self) -> DataFrame:
        return empty_feed(self.spark, "load_forecasts")

    def cause_notices(self) -> DataFrame:
        return empty_feed(self.spark, "cause_notices")

    def measures(self) -> DataFrame:
        return european.validate_measures(self.feed("redispatch_measures"))

    def reports(self) -> DataFrame:
        return european.as_curtailment_reports(self.measures(), self._readings())

    def regions(self) -> DataFrame:
        return self.settings.select("region", "point_id")

    def plants(self) -> DataFrame:
        """Return one synthetic, always-active plant per region with that region's total capacity."""
        return self.settings.select(
            "region",
            col("capacity_mw").alias("nameplate_mw"),
            lit(None).cast("string").alias("fuel_type"),
            lit("0001-01-01").cast("date").alias("operating_date"),
            lit(None).cast("date").alias("retirement_date"),
        )

    def _curtailment_from_feeds(self) -> DataFrame:
        return self._of_known_regions(super()._curtailment_from_feeds())

    def _generation_load_from_feeds(self) -> DataFrame:
        feeds = european.as_fuel_mix(self._readings()), european.as_load_readings(
            self._readings()
        )
        return self._of_known_regions(hourly_generation_load(*feeds))

    def _readings(self) -> DataFrame:
        return self.feed("foreign_readings")

    def _of_known_regions(self, hours: DataFrame) -> DataFrame:
        return hours.join(self.settings, "region", "left_semi")


def foreign_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``curtailment`` and ``generation_load`` from the European feeds, and return their full outer join.

    Curtailment is 0 for hours with readings but no redispatch measure. Measures with invalid times or power are
    quarantined, and regions without a valid time zone are excluded. An empty readings feed raises ``NoDataError``
    before any write.
    """
    warehouse = market_warehouse(Warehouse(spark, out_dir))
    data = EuropeanData.open(spark, data_dir)
    data.require_feeds()
    quarantine(warehouse, REDISPATCH_QUARANTINE, filter_rejected(data.measures()))
    curtailment_df = store_hourly(warehouse, CURTAILMENT, data.curtailment())
    return join_hours(
        curtailment_df,
        store_hourly(warehouse, GENERATION_LOAD, data.generation_load()),
        "full",
    )


def foreign_market_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = TODAY,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Publish all outputs of the daily refresh for the European market, and return its 48-hour forecast.

    Each hourly row includes the local hour of day, the likely curtailment cause, whether it falls in the recommended
    charging window, and the number of training rows for its region.
    """
    warehouse = market_warehouse(Warehouse(spark, out_dir))
    data = EuropeanData.open(spark, data_dir)
    if refresh.DailyRefresh(warehouse, data, today, boosting).run():
        quarantine(warehouse, REDISPATCH_QUARANTINE, filter_rejected(data.measures()))

    ts_col = col("timestamp")
    train_df = warehouse.read(refresh.TRAINING_FRAME).filter(
        ts_col < lit(utc_midnight(today))
    )
    action_cards_df = data.with_zone(warehouse.read(refresh.ACTION_CARDS))
    region_summary_df = action_cards_df.join(
        train_df.groupBy("region").count(), "region", "left"
    )
    forecast_df = join_hours(
        warehouse.read(refresh.FORECAST), warehouse.read(refresh.COMING_CAUSES)
    )
    return forecast_df.join(region_summary_df, "region").select(
        *REGION_HOUR_KEY,
        local_hour(ts_col, data.zone).alias("hour_of_day"),
        coalesce("count", lit(0)).alias("train_rows"),
        "baseline_mwh",
        FORECAST_MWH,
        "type",
        "transmission_share",
        ((ts_col >= col("window_start")) & (ts_col < col("window_end")))
        .eqNullSafe(True)
        .alias("in_window"),
    )


def market_warehouse(base_warehouse: Warehouse) -> Warehouse:
    """Return a warehouse rooted at the European market's subdirectory of ``base_warehouse``."""
    return Warehouse(base_warehouse.spark, f"{base_warehouse.root}/second_market")
