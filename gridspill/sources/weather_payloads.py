"""Validate and flatten the JSON responses of the weather service.

A response holds parallel arrays under ``hourly`` and is accepted or rejected as a whole. Each body is parsed once with
the declared schema; only invalid bodies are parsed again to classify the error.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from gridspill.functions.clock import parse_utc_minute
from gridspill.sources.verdicts import OK, download_failed, with_column_evaluated_once


class Variable(NamedTuple):
    """Mapping from a measurement array in the response to an output column."""

    name: str
    unit: str
    column: str
    divisor: float = 1.0


# The service's variables and their expected units. Dividing by 3.6 converts km/h to m/s.
VARIABLES = (
    Variable("shortwave_radiation", "W/m²", "irradiance_w_m2"),
    Variable("wind_speed_10m", "km/h", "wind_speed_ms", divisor=3.6),
    Variable("temperature_2m", "°C", "temp_c"),
    Variable("cloud_cover", "%", "cloud_cover_pct"),
)

ARCHIVE = "archive"
FORECAST = "forecast"

WEATHER_QUARANTINE = "weather_quarantine"

_ARRAY_FIELDS = ("time", *(variable.name for variable in VARIABLES))
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add a ``status`` column and, for valid payloads, the typed arrays as ``hourly``.

    The status is the first match among ``http_error``, ``bad_json`` (not exactly one JSON object), ``missing_field``
    (an array is missing), ``ragged`` (array lengths differ), ``bad_value`` (invalid timestamp or number) and ``ok``.
    """
    body = col("body")
    typed = when(
        ~download_failed(), _parse_json_object(body, _hourly_field("double"))["hourly"]
    )
    parsed = with_column_evaluated_once(payloads, "parsed", typed)
    with_timestamps = with_column_evaluated_once(
        parsed, "instants", transform("parsed.time", parse_utc_minute)
    )

    arrays = col("parsed")
    untyped = from_json(
        body, f"struct<{_hourly_field('string')}>", _STRICT_JSON_OPTIONS
    )["hourly"]
    is_valid = (
        _has_all_arrays(arrays)
        & _has_equal_array_lengths(arrays)
        & forall("instants", lambda ts: ts.isNotNull())
    )
    status = (
        when(download_failed(), "http_error")
        .when(is_valid, OK)
        .when(_parse_json_object(body).isNull(), "bad_json")
        .when(~_has_all_arrays(untyped), "missing_field")
        .when(~_has_equal_array_lengths(untyped), "ragged")
        .otherwise("bad_value")
    )
    hourly = when(col("status") == OK, arrays.withField("time", col("instants")))
    return with_column_evaluated_once(with_timestamps, "status", status).select(
        *payloads.columns, "status", hourly.alias("hourly")
    )


def explode_readings(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each valid payload into one row per array ``position``, using the weather table's column names and units.

    ``passthrough_cols`` are copied to each reading. Wind speed is assumed to be km/h regardless of the declared unit.
    """
    readings = arrays_zip(*(col("hourly")[name].alias(name) for name in _ARRAY_FIELDS))
    return validated.select(
        *passthrough_cols, posexplode(readings).alias("position", "reading")
    ).select(
        *passthrough_cols,
        "position",
        col("reading.time").alias("timestamp"),
        *(
            (col("reading")[variable.name] / variable.divisor).alias(variable.column)
            for variable in VARIABLES
        ),
    )


def extract_declared_units(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per valid payload and ``variable``, with the declared ``unit`` and whether it is ``expected``."""
    fields = ", ".join(f"{variable.name}: variant" for variable in VARIABLES)
    units = from_json("body", f"hourly_units struct<{fields}>", _STRICT_JSON_OPTIONS)[
        "hourly_units"
    ]

    def build_unit_struct(variable: Variable) -> Column:
        value = col("units")[variable.name]
        unit = when(
            schema_of_variant(value) == "STRING", value.cast("string")
        ).otherwise("undeclared")
        return struct(
            lit(variable.name).alias("variable"),
            unit.alias("unit"),
            (unit == variable.unit).alias("expected"),
        )

    valid_payloads = with_column_evaluated_once(
        validated.filter(col("status") == OK), "units", units
    )
    return valid_payloads.select(
        *passthrough_cols, inline(array(*map(build_unit_struct, VARIABLES)))
    )


def _hourly_field(measure_type: str) -> str:
    measures = ", ".join(
        f"{variable.name}: array<{measure_type}>" for variable in VARIABLES
    )
    return f"hourly: struct<time: array<string>, {measures}>"


def _parse_json_object(body: Column, *fields: str) -> Column:
    """Parse the given fields from ``body``, returning null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the body is wrapped in an array
    and followed by a sentinel holding its hash. The sentinel is only parsed second if nothing trails the object.
    """
    body_hash = xxhash64(body)
    wrapped = concat(
        lit("["), body, lit(',{"_seal":'), body_hash.cast("string"), lit("}]")
    )
    elements = from_json(
        wrapped,
        f"array<struct<{', '.join(['_seal: bigint', *fields])}>>",
        _STRICT_JSON_OPTIONS,
    )
    return transform(
        array(elements),
        lambda arr: when(get(arr, 1)["_seal"] == body_hash, get(arr, 0)),
    )[0]


def _has_all_arrays(hourly: Column) -> Column:
    return reduce(and_, (hourly[name].isNotNull() for name in _ARRAY_FIELDS))


def _has_equal_array_lengths(hourly: Column) -> Column:
    return (
        size(array_distinct(array(*(size(hourly[name]) for name in _ARRAY_FIELDS))))
        == 1
    )
