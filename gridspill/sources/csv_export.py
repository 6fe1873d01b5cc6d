"""Portable CSV exports that round-trip without data loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting, preserve whitespace, and format timestamps as ISO 8601 with a UTC offset.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Quoted fields may contain line breaks, so the files are not splittable. Small files preserve read parallelism.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by ``write_csv``, failing on a mismatched header or a malformed record."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # Unquoted empty fields always read as null. A unique nullValue sentinel preserves quoted empty strings.
    return reader.csv(
        path,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
