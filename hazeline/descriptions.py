"""Catalog descriptions of the warehouse's relations and columns."""

from hazeline.schemas import POLLUTANTS

_RELATION_DESCRIPTIONS = {
    "raw_hourly": "Hourly silver: every loaded station reading, with repeats and malformed times.",
    "raw_historical": "Historical silver: the archive's daily means per city, as they were loaded.",
    "stg_hourly": "The hourly readings that have a valid local time.",
    "stg_historical": "The archive days that have a valid date, with the measures of both feeds.",
    "mart_daily_aqi": "One row per city and day, with the air quality indexes from both feeds.",
    "mart_pollutants": "Daily concentrations per city; a day in both feeds has a row from each.",
    "mart_pollutants_merged": "Daily concentrations from both feeds, one row per city and day.",
    "aqi_revision_history": "Every version that a row of the daily AQI table has had.",
}
_POLLUTANT_DESCRIPTIONS = (
    "Particles up to 10 micrometres",
    "Particles up to 2.5 micrometres",
    "Carbon monoxide",
    "Nitrogen dioxide",
    "Sulphur dioxide",
    "Ground-level ozone",
)
_COLUMN_DESCRIPTIONS = {
    "city_id": "The city, as numbered in the register of cities.",
    "station_id": "The polled point, as numbered in the register of stations.",
    "timestamp": "The reading's local wall time, as the text that was delivered.",
    "observed_at": "The local calendar day that the row describes.",
    "date": "The local date under which the loader filed the reading.",
    "hour": "The local clock hour that the loader found, 0 to 23.",
    "ingested_at": "The instant at which the row was loaded into silver.",
    **{
        name: f"{description}, in µg/m³."
        for name, description in zip(POLLUTANTS, _POLLUTANT_DESCRIPTIONS, strict=True)
    },
    "aerosol_optical_depth": "How strongly haze dims sunlight through the whole air column.",
    "dust": "Wind-blown mineral dust near the ground, in µg/m³.",
    "uv_index": "The strength of sunburning ultraviolet light.",
    "us_aqi": "The United States air quality index, nominally 0 to 500; higher is worse.",
    "european_aqi": "The European air quality index; higher is worse.",
    "us_aqi_7d_avg": "The mean us_aqi of this row and the city's six before it, across any gaps.",
    "aqi_category": "The health category of us_aqi, from Good to Hazardous, or Unknown.",
    "source_rows": "The number of daily rows that were merged into this one.",
    "version": "The number of this version of the city day, from 1.",
    "valid_from": "The first UTC date as of which the table had these values.",
    "valid_to": "The UTC date on which the next version began; null for the current one.",
}
# Per-relation overrides of the default column descriptions.
_COLUMN_DESCRIPTIONS_BY_RELATION = {
    "raw_historical": {"date": "The local day of the means, as yyyy-MM-dd text."},
    "stg_hourly": {"observed_at": "The reading's local wall time, without a zone."},
}


def describe(relation: str, column: str | None = None) -> str | None:
    """Return the description of a relation or one of its columns, or None if there is none."""
    if column is None:
        return _RELATION_DESCRIPTIONS.get(relation)
    return (
        _COLUMN_DESCRIPTIONS | _COLUMN_DESCRIPTIONS_BY_RELATION.get(relation, {})
    ).get(column)
