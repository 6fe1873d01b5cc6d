"""Land, validate and parse the grid operator's daily CSV reports.

Each report has its own header and is accepted or rejected as a whole. Spark's CSV reader applies one column order to
all files and validates line by line, so each report is kept as a single row until it has been validated.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    forall,
    get,
    lit,
    replace,
    size,
    split,
    transform,
    url_decode,
    url_encode,
    when,
)

from gridspill.functions.clock import parse_offset_time
from gridspill.functions.measures import parse_decimal
from gridspill.session import session_settings
from gridspill.sources.schemas import FEED_SCHEMAS, FUELS
from gridspill.sources.verdicts import OK, download_failed, with_column_evaluated_once


class Field(NamedTuple):
    """A report column definition: source header, output column name, parser and whether it is required."""

    header: str
    column: str
    parse: Callable[[Column], Column]
    needed: bool = True


def _parse_text(text: Column) -> Column:
    return when(text != "", text)


_INTERVAL_START = Field("Interval Start", "interval_start", parse_offset_time)

# The headers that the operator uses in each feed. Other columns are ignored.
REPORT_FIELDS = {
    "curtailment": (
        _INTERVAL_START,
        Field("Curtailment Reason", "curtailment_reason", _parse_text),
        Field("Curtailment MWH", "curtailment_mwh", parse_decimal),
    ),
    "fuel_mix": (
        _INTERVAL_START,
        *(
            Field(
                fuel.replace("_", " ").title(),
                f"{fuel}_mw",
                parse_decimal,
                needed=fuel in ("solar", "wind"),
            )
            for fuel in FUELS
        ),
    ),
    "load": (_INTERVAL_START, Field("Load", "load_mw", parse_decimal)),
}

REPORT_DAY = ("feed", "region", "report_date")

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def land_reports(files_df: DataFrame, path: str) -> None:
    """Write downloads, including their bodies, to a new directory partitioned by feed, URL-encoded region and date.

    Rebalancing sends all of a region's dates to one task, size permitting, so the commit moves a single directory.
    """
    encoded_df = files_df.withColumn("region", url_encode("region"))
    encoded_df.hint("rebalance", "feed", "region").write.partitionBy(
        *REPORT_DAY
    ).parquet(path)


def read_landed_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the downloads written by ``land_reports``. Filters on feed, region and date prune partitions."""
    schema = spark.read.schema(FEED_SCHEMAS["report_files"]).parquet().schema
    # Spark reads an empty-string partition value back as null.
    region = url_decode(coalesce("region", lit("")))
    # Cap listing parallelism. By default, Spark starts one task per region just to list a few date partitions.
    with session_settings(
        spark, {_LISTING_PARALLELISM_CONF: 2 * spark.sparkContext.defaultParallelism}
    ):
        landed_df = spark.read.schema(schema).parquet(path)
    return landed_df.withColumn("region", region).select(*schema.names)


def validate_reports(files_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each download, and a ``data_lines`` count to those that are ``ok``.

    The first matching status applies: ``http_error``, ``empty``, ``bad_header`` (unknown feed, or a missing or
    duplicate required column), ``ragged`` (a line's field count differs from the header's), ``bad_value``, ``ok``.
    """
    status = when(download_failed(), "http_error").when(col("header").isNull(), "empty")
    for feed, fields in REPORT_FIELDS.items():
        status = status.when(
            col("feed") == feed,
            _content_status([field for field in fields if field.needed]),
        )
    validated_df = with_column_evaluated_once(
        _split_bodies(files_df), "status", status.otherwise("bad_header")
    )
    line_count = when(col("status") == OK, size("lines").cast("long"))
    return validated_df.select(
        *files_df.columns, "status", line_count.alias("data_lines")
    )


def parse_report_lines(valid_files_df: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's valid downloads into one typed row per data line, matching columns by header.

    A value is null if its column is missing from the report, or the field is empty or cannot be parsed.
    """
    fields = REPORT_FIELDS[feed]
    reports_df = _split_bodies(valid_files_df.filter(col("feed") == feed))
    lines_df = reports_df.withColumn(
        "positions", array(*map(_header_index, fields))
    ).withColumn("line", explode("lines"))
    columns = [
        field.parse(get("line", col("positions")[i])).alias(field.column)
        for i, field in enumerate(fields)
    ]
    return lines_df.select("region", "report_date", *columns)


def _split_bodies(files_df: DataFrame) -> DataFrame:
    """Add the ``header`` and data ``lines``, split into fields. Skips empty lines and assumes fields are unquoted."""
    lines = array_remove(split(replace("body", lit("\r\n"), lit("\n")), "\n"), "")
    split_df = with_column_evaluated_once(
        files_df, "table", transform(lines, lambda line: split(line, ","))
    )
    return split_df.select(
        *files_df.columns,
        get("table", 0).alias("header"),
        F.slice("table", 2, array_size("table")).alias("lines"),
    )


def _content_status(required_fields: list[Field]) -> Column:
    header = col("header")

    def appears_once_in_header(field: Field) -> Column:
        return size(array_remove(header, field.header)) == size(header) - 1

    def is_parseable(field: Field) -> Column:
        raw_values = array_distinct(
            transform("lines", lambda line: get(line, _header_index(field)))
        )
        return forall(
            raw_values, lambda text: (text == "") | field.parse(text).isNotNull()
        )

    return (
        when(~reduce(and_, map(appears_once_in_header, required_fields)), "bad_header")
        .when(exists("lines", lambda line: size(line) != size(header)), "ragged")
        .when(~reduce(and_, map(is_parseable, required_fields)), "bad_value")
        .otherwise(OK)
    )


def _header_index(field: Field) -> Column:
    """Return the field's zero-based index in the report header, or -1 if it is missing."""
    return array_position("header", field.header).cast("int") - 1
