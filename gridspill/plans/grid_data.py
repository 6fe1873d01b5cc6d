"""Access to the raw feeds in a data directory and the derived tables shared by most jobs."""

from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridspill.defaults import LOCAL_TIMEZONE
from gridspill.errors import TableNotFoundError
from gridspill.functions.clock import Zone, utc_midnight
from gridspill.operators.curtailment import (
    hourly_curtailment,
    extract_curtailment_amounts,
)
from gridspill.operators.features import (
    align_hours,
    drop_incomplete_rows,
    feature_frame,
)
from gridspill.operators.generation import hourly_generation_load
from gridspill.operators.horizon import build_grid_features, naive_forecast
from gridspill.operators.timeseries import latest_by_hour_of_day
from gridspill.operators.weather import (
    hourly_weather,
    representative_weather,
    weather_forecast,
)
from gridspill.plans.stored import CURTAILMENT, GENERATION_LOAD, WEATHER, read_hourly
from gridspill.session import materialize, run_concurrently
from gridspill.sources.feeds import read_feed, require_rows
from gridspill.sources.schemas import DAILY_FEEDS, WEATHER_MEASURES
from gridspill.sources.verdicts import drop_valid_bodies
from gridspill.sources.warehouse import Warehouse
from gridspill.sources.weather_payloads import ARCHIVE, validate_payloads

# Feed columns that record when a row became available.
_ARRIVAL_TIME_COLUMNS = ("landed_at", "fetched_at", "published_at")


@dataclass(frozen=True)
class GridData:
    """Lazy views over the feeds. Data is read only when a result is requested, and only the required columns.

    A stored hourly table, if provided, is used instead of its raw feeds. ``zone`` is the market's time zone, used for
    day boundaries, calendar features and recommendations. If ``as_of`` is set, feeds are filtered to the rows that had
    arrived by that time.
    """

    weather_feed: ClassVar[str] = "weather_payloads"

    spark: SparkSession
    data_dir: str
    stored_curtailment: DataFrame | None = None
    stored_generation_load: DataFrame | None = None
    stored_weather: DataFrame | None = None
    zone: Zone = LOCAL_TIMEZONE
    as_of: datetime | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "GridData":
        return source if isinstance(source, cls) else cls(spark, source)

    @classmethod
    def with_stored_tables(
        cls, warehouse: Warehouse, data_dir: str, zone: str = LOCAL_TIMEZONE
    ) -> "GridData":
        """Create an instance that uses the warehouse's hourly tables and reads everything else from ``data_dir``."""
        names = CURTAILMENT, GENERATION_LOAD, WEATHER
        tables = [
            read_hourly(warehouse, name) if warehouse.exists(name) else None
            for name in names
        ]
        if all(table is None for table in tables):
            raise TableNotFoundError(
                f"{warehouse.root} holds none of the tables {names}"
            )
        return cls(warehouse.spark, data_dir, *tables, zone)

    def with_tables(
        self, curtailment: DataFrame, generation_load: DataFrame, weather: DataFrame
    ) -> "GridData":
        return replace(
            self,
            stored_curtailment=curtailment,
            stored_generation_load=generation_load,
            stored_weather=weather,
        )

    def materialized(self) -> "GridData":
        """Return a copy with the hourly tables materialized, since forecasts read them several times.

        Weather is limited to the regions' representative points, the only ones that forecasts use. Each series stays in
        one partition, so the task that reads it can aggregate it before any shuffle.
        """
        curtailment = self.curtailment().repartition("region")
        tables = [
            curtailment,
            self.generation_load(),
            self._weather_of_representative_points(),
        ]
        return self.with_tables(*run_concurrently(self.spark, materialize, tables))

    def feed(self, name: str) -> DataFrame:
        df = read_feed(self.spark, self.data_dir, name)
        arrival_column = (
            next(
                (column for column in _ARRIVAL_TIME_COLUMNS if column in df.columns),
                None,
            )
            if self.as_of
            else None
        )
        return (
            df
            if arrival_column is None
            else df.filter(col(arrival_column) <= lit(self.as_of))
        )

    def require_feeds(self) -> None:
        """Raise ``NoDataError`` if any feed required for forecasting is empty."""
        for name in (*DAILY_FEEDS, self.weather_feed, "grid_regions"):
            require_rows(self.feed(name), name)

    def with_zone(self, df: DataFrame) -> DataFrame:
        """Add any columns needed to evaluate ``zone`` on a DataFrame keyed by region. No-op by default."""
        return df

    def load_forecasts(self) -> DataFrame:
        return self.feed("load_forecasts")

    def cause_notices(self) -> DataFrame:
        return self.feed("cause_notices")

    def reports(self) -> DataFrame:
        return self.feed("curtailment_reports")

    def regions(self) -> DataFrame:
        return self.feed("grid_regions")

    def plants(self) -> DataFrame:
        return self.feed("plants")

    def judged_payloads(self) -> DataFrame:
        return validate_payloads(self.feed(self.weather_feed))

    def judged_archive(self) -> DataFrame:
        """Return the validated archive responses: valid ones as typed arrays, invalid ones with their raw body."""
        return drop_valid_bodies(
            self.judged_payloads().filter(col("endpoint") == ARCHIVE)
        )

    def curtailment(self) -> DataFrame:
        if self.stored_curtailment is not None:
            return self.stored_curtailment
        return self._curtailment_from_feeds()

    def curtailed_amounts(self) -> DataFrame:
        """Return rows that sum to ``curtailment``. Coarser aggregations can use them to save a shuffle."""
        if self.stored_curtailment is not None:
            return self.stored_curtailment
        return extract_curtailment_amounts(self.reports())

    def generation_load(self) -> DataFrame:
        if self.stored_generation_load is not None:
            return self.stored_generation_load
        return self._generation_load_from_feeds()

    def weather(self) -> DataFrame:
        if self.stored_weather is not None:
            return self.stored_weather
        return hourly_weather(self.judged_payloads())

    def regional_weather(self) -> DataFrame:
        """Return the weather at each region's representative point.

        Only those points' raw responses are parsed. They are repartitioned by region before being exploded into hours.
        """
        if self.stored_weather is not None:
            return representative_weather(self.stored_weather, self.regions())
        payloads = representative_weather(
            self.feed(self.weather_feed).drop("region"), self.regions()
        )
        return hourly_weather(
            validate_payloads(payloads).repartition("region"), key="region"
        )

    def last_regional_weather(self, today: date) -> DataFrame:
        """Return ``latest_by_hour_of_day`` for ``regional_weather``, aggregating by point before the region join."""
        weather = (
            self._weather_of_representative_points()
            if self.stored_weather is None
            else self.stored_weather
        )
        latest_weather = latest_by_hour_of_day(
            weather, WEATHER_MEASURES, utc_midnight(today), ["point_id"]
        )
        return representative_weather(latest_weather, self.regions())

    def aligned_hours(self) -> DataFrame:
        return align_hours(
            self.curtailment(), self.generation_load(), self.regional_weather()
        )

    def feature_frame(self) -> DataFrame:
        tables = (
            self.with_zone(self.curtailment()),
            self.generation_load(),
            self.regional_weather(),
        )
        return feature_frame(*tables, self.plants(), self.zone)

    def training_frame(self) -> DataFrame:
        return drop_incomplete_rows(self.feature_frame())

    def outlook(self, today: date) -> DataFrame:
        origin = utc_midnight(today)
        baseline = self.with_zone(naive_forecast(self.curtailment(), origin))
        return build_grid_features(
            baseline,
            self.generation_load(),
            self.load_forecasts(),
            self.plants(),
            origin,
            self.zone,
        )

    def regional_weather_forecast(self, today: date) -> DataFrame:
        return representative_weather(
            weather_forecast(self.judged_payloads(), today), self.regions()
        )

    def _weather_of_representative_points(self) -> DataFrame:
        if self.stored_weather is not None:
            return self.stored_weather.join(self.regions(), "point_id", "left_semi")
        payloads = self.feed(self.weather_feed).join(
            self.regions(), "point_id", "left_semi"
        )
        return hourly_weather(validate_payloads(payloads).repartition("point_id"))

    def _curtailment_from_feeds(self) -> DataFrame:
        return hourly_curtailment(self.reports())

    def _generation_load_from_feeds(self) -> DataFrame:
        return hourly_generation_load(self.feed("fuel_mix"), self.feed("load_readings"))


# Input for jobs that only read the hourly tables: a directory of raw feeds, or a GridData with stored tables.
Source = str | GridData
