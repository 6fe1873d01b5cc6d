import json

from gridspill.operators.weather import hourly_weather
from gridspill.sources.weather_payloads import extract_declared_units, validate_payloads
from tests.builders import feed, hour, make_payload, make_weather_body
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows

TWO_HOURS = [hour(0), hour(1)]
VALID_BODY = make_weather_body(TWO_HOURS)

# Synthetic response bodies, including deliberately malformed ones.
BODIES_BY_STATUS = {
    "ok": [
        VALID_BODY,
        f"\n {VALID_BODY}\r\n",
        json.dumps(json.loads(VALID_BODY), indent=2, sort_keys=True),
        make_weather_body([]),
        make_weather_body(TWO_HOURS, None, cloud_cover=[1e3, -2], extra=[{"time": 1}]),
        VALID_BODY.replace('"latitude": 36.0', '"hourly_units": [1], "_seal": "x"'),
    ],
    "bad_json": [
        None,
        "",
        "null",
        "7",
        "<html>",
        VALID_BODY[:-1],
        f"[{VALID_BODY}]",
        f"{VALID_BODY} x",
        f"{VALID_BODY}]",
        f"{VALID_BODY},{VALID_BODY}",
        VALID_BODY + VALID_BODY,
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("1.0", "NaN"),
        VALID_BODY.replace("36.0", "036"),
        VALID_BODY.replace("1.0]", "1.0,]"),
    ],
    "missing_field": [
        "{}",
        '{"hourly": []}',
        '{"hourly": "text"}',
        VALID_BODY.replace("hourly", "Hourly"),
        VALID_BODY.replace("cloud_cover", "clouds"),
        make_weather_body(TWO_HOURS, cloud_cover=None),
        make_weather_body(TWO_HOURS, cloud_cover="[1, 2]"),
        make_weather_body(TWO_HOURS, cloud_cover={"a": 1}, temperature_2m=[1]),
    ],
    "ragged": [
        make_weather_body(TWO_HOURS, cloud_cover=[1]),
        make_weather_body(TWO_HOURS, temperature_2m=["x", [1], 3]),
    ],
    "bad_value": [
        *(
            make_weather_body(TWO_HOURS, temperature_2m=[1, value])
            for value in ("2", "NaN", "", True, [2], {})
        ),
        *(
            make_weather_body([hour(0)], time=[value])
            for value in ("2026-02-30T00:00", "2026-01-05T00:00:00", None, 5)
        ),
    ],
}


def test_validation_assigns_first_matching_status(spark):
    cases = [
        (body, 200, status)
        for status, bodies in BODIES_BY_STATUS.items()
        for body in bodies
    ]
    cases += [(VALID_BODY, 500, "http_error"), (VALID_BODY, None, "http_error")]
    payloads = [
        make_payload(payload_id, body, http_status=code)
        for payload_id, (body, code, _) in enumerate(cases)
    ]
    validated_df = validate_payloads(feed(spark, "weather_payloads", payloads))
    assert collect_rows(validated_df.select("body", "http_status", "status")) == cases
    assert_rows_equal(
        validated_df.filter("hourly IS NOT NULL").select("status").distinct(), [("ok",)]
    )


def test_hourly_weather_converts_wind_to_mps_and_keeps_entire_latest_record(spark):
    payloads = [
        make_payload(
            9, make_weather_body([hour(0), hour(1), hour(2)], wind_speed_10m=[36, 1, 1])
        ),
        make_payload(1, make_weather_body([hour(1), hour(2)], 7), fetched_at=hour(1)),
        make_payload(
            2,
            make_weather_body([hour(1), hour(1)], None, wind_speed_10m=[1, 0]),
            fetched_at=hour(1),
        ),
        make_payload(
            3,
            make_weather_body([hour(0), hour(3)], cloud_cover=[1]),
            fetched_at=hour(2),
        ),
    ]
    weather_df = hourly_weather(
        validate_payloads(feed(spark, "weather_payloads", payloads))
    )
    assert_rows_equal(
        weather_df,
        [
            (1, hour(0), 1, 10, 1, 1),
            (1, hour(1), None, 0, None, None),
            (1, hour(2), 7, 7 / 3.6, 7, 7),
        ],
    )


def test_missing_or_non_string_units_are_undeclared(spark):
    units = {"temperature_2m": "°C", "wind_speed_10m": "m/s", "cloud_cover": 1}
    body = json.dumps(json.loads(VALID_BODY) | {"hourly_units": units})
    validated_df = validate_payloads(
        feed(spark, "weather_payloads", [make_payload(1, body)])
    )
    expected = [("temperature_2m", "°C", True), ("wind_speed_10m", "m/s", False)]
    expected += [
        ("cloud_cover", "undeclared", False),
        ("shortwave_radiation", "undeclared", False),
    ]
    assert_rows_equal(extract_declared_units(validated_df), expected)


def test_status_filter_does_not_reparse_json(spark, small_feeds):
    validated_df = validate_payloads(
        spark.read.parquet(f"{small_feeds}/weather_payloads.parquet")
    )
    plan = get_physical_plan(
        validated_df.filter("status = 'ok' AND endpoint = 'archive'")
    )
    assert plan.count("from_json") == get_physical_plan(validated_df).count("from_json")
    assert "EqualTo(endpoint,archive)" in plan
