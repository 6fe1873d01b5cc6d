import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from gridspill.session import build_session
from gridspill.sources.warehouse import Warehouse
from tests.awkward_feeds import write_edge_case_feeds
from tests.comparison import get_physical_plan

SESSION_SETTINGS = {
    # Use a half-hour UTC offset with its own DST transitions: results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Many tests generate the same code, and compiling it takes longer than running it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("tests", local_cores=4, **SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_feeds() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_feeds() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_feeds(spark, small_feeds, tmp_path_factory) -> str:
    return write_edge_case_feeds(small_feeds, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written to Parquet, using the config in effect at write time."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df.select("*")))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
