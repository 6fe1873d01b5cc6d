"""Load raw downloaded files as rows of the download feeds.

Request parameters are parsed from the directory path, and the fetch time is the file's modification time::

    reports/feed=curtailment/region=NP15/report_date=2026-03-06/*.csv
    weather/endpoint=archive/point_id=7/start_date=2025-03-01/end_date=2026-02-28/*.json
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from gridspill.sources.filesystem import FileSystem
from gridspill.sources.schemas import FEED_SCHEMAS

_FOLDERS = {
    "report_files": ("reports", "*.csv"),
    "weather_payloads": ("weather", "*.json"),
}


def read_download_folders(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Return a DataFrame per feed with one row per file under ``root``, skipping feeds that have no directory."""
    fs = FileSystem(spark, root)
    return {
        feed: _read_folder(
            spark, f"{root}/{folder}", pattern, StructType.fromDDL(FEED_SCHEMAS[feed])
        )
        for feed, (folder, pattern) in _FOLDERS.items()
        if fs.exists(f"{root}/{folder}")
    }


def _read_folder(
    spark: SparkSession, path: str, pattern: str, schema: StructType
) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    file_columns = {
        schema.names[0]: xxhash64("path", "modificationTime"),
        "fetched_at": col("modificationTime"),
        "http_status": lit(200),
        "body": col("content"),
    }
    # Partition discovery would infer column types and turn region "007" into the integer 7.
    columns = {
        name: file_columns.get(name, regexp_extract("path", f"/{name}=([^/]*)/", 1))
        for name in schema.names
    }
    return files_df.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
