"""Measure names and the declared schema of every input table."""

from collections.abc import Iterable

# Concentrations in micrograms per cubic metre, in table column order.
POLLUTANTS = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
)
INDEXES = ("us_aqi", "european_aqi")
MEASURES = (*POLLUTANTS, *INDEXES)
ARCHIVE_MEASURES = (*POLLUTANTS, "aerosol_optical_depth", "dust", "uv_index", *INDEXES)
COORDINATES = ("latitude", "longitude")

CITY_DAY_KEY = ("city_id", "observed_at")
RUN_KEY = ("run_date", "run_hour")


def columns_ddl(names: Iterable[str], sql_type: str) -> str:
    """Build a DDL string for columns that share one type."""
    return ", ".join(f"{name} {sql_type}" for name in names)


HOURLY_SILVER = (
    f"city_id bigint, station_id bigint, timestamp string, {columns_ddl(MEASURES, 'double')}, "
    "hour int, ingested_at timestamp, date date"
)
HISTORICAL_SILVER = f"city_id bigint, date string, {columns_ddl(ARCHIVE_MEASURES, 'double')}, ingested_at timestamp"

TABLE_SCHEMAS = {
    "cities": (
        "city_id bigint, city_name string, country string, latitude double, longitude double, "
        "utc_offset_minutes int"
    ),
    "stations": (
        "station_id bigint, city_id bigint, latitude double, longitude double, setting string, "
        "note string"
    ),
    "api_payloads": (
        "fetch_id bigint, city_id bigint, station_id bigint, run_started_at timestamp, "
        "fetched_at timestamp, body string"
    ),
    "bronze_hourly": (
        "file_id bigint, city_id bigint, station_id bigint, run_date string, run_hour string, "
        "landed_at timestamp, body string"
    ),
    "archive_rows": (
        f"line_id bigint, city_id bigint, date string, {columns_ddl(ARCHIVE_MEASURES, 'string')}"
    ),
    "archive_files": "file_id bigint, city_id bigint, content string",
    "raw_historical": HISTORICAL_SILVER,
    "raw_hourly": HOURLY_SILVER,
    "index_bands": (
        "band_id bigint, pollutant string, conc_low double, conc_high double, index_low double, "
        "index_high double"
    ),
}
