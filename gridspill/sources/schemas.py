"""Schemas of the raw feeds, and the measure columns of the three hourly tables."""

FUELS = (
    "solar",
    "wind",
    "geothermal",
    "biomass",
    "biogas",
    "small_hydro",
    "coal",
    "nuclear",
    "natural_gas",
    "large_hydro",
    "batteries",
    "imports",
    "other",
)

DAILY_FEEDS = ("curtailment_reports", "fuel_mix", "load_readings")

CURTAILMENT_MEASURES = ("total_curtailed_mwh", "transmission_mwh", "oversupply_mwh")
GENERATION_LOAD_MEASURES = ("solar_mwh", "wind_mwh", "demand_mwh")
WEATHER_MEASURES = ("irradiance_w_m2", "wind_speed_ms", "temp_c", "cloud_cover_pct")

_DAILY_REPORT_SCHEMA = "region string, report_date date, landed_at timestamp"
_READING_SCHEMA = f"{_DAILY_REPORT_SCHEMA}, reading_time timestamp, interval_start timestamp, interval_end timestamp"
_CURTAILMENT_REPORT_SCHEMA = (
    f"{_DAILY_REPORT_SCHEMA}, plant_id bigint, interval_start timestamp, interval_end timestamp, curtailment_type string, "
    "curtailment_reason string, fuel_type string, curtailment_mwh double, curtailment_mw double"
)
_WEATHER_PAYLOAD_SCHEMA = (
    "payload_id bigint, point_id bigint, endpoint string, start_date date, end_date date, fetched_at timestamp, "
    "http_status int, body string"
)
_FORECAST_HOUR_FIELDS = ", ".join(
    f"{name}: double" for name in (*WEATHER_MEASURES, "load_forecast_mw")
)

FEED_SCHEMAS = {
    "curtailment_reports": _CURTAILMENT_REPORT_SCHEMA,
    "curtailment_revisions": _CURTAILMENT_REPORT_SCHEMA,
    "fuel_mix": f"{_READING_SCHEMA}, "
    + ", ".join(f"{fuel}_mw double" for fuel in FUELS),
    "load_readings": f"{_READING_SCHEMA}, load_mw double",
    "load_forecasts": "region string, published_at timestamp, interval_start timestamp, load_forecast_mw double",
    "report_files": (
        "file_id bigint, feed string, region string, report_date date, fetched_at timestamp, http_status int, "
        "body string"
    ),
    "weather_payloads": _WEATHER_PAYLOAD_SCHEMA,
    "weather_points": "point_id bigint, region string, latitude double, longitude double",
    "grid_regions": "region string, grid string, point_id bigint",
    "plants": (
        "plant_id bigint, region string, plant_name string, fuel_type string, nameplate_mw double, "
        "operating_date date, retirement_date date, latitude double, longitude double"
    ),
    "cause_notices": (
        "notice_id bigint, region string, interval_start timestamp, published_at timestamp, cause string, remark string"
    ),
    "cause_requests": "request_id bigint, region string, requested_at timestamp, asked_time string",
    "forecast_history": (
        "issue_id bigint, feed string, region string, published_at timestamp, first_hour timestamp, "
        f"hours array<struct<{_FORECAST_HOUR_FIELDS}>>"
    ),
    "foreign_readings": (
        "region string, feed string, landed_at timestamp, interval_start timestamp, resolution_minutes int, "
        "production_type string, power_mw double"
    ),
    "redispatch_measures": (
        "notice_id bigint, measure_id bigint, region string, published_at timestamp, starts_at timestamp, "
        "ends_at timestamp, power_mw double, direction string, production_type string, reason string"
    ),
    "foreign_weather_payloads": f"{_WEATHER_PAYLOAD_SCHEMA}, region string, time_zone string, capacity_mw double",
}
