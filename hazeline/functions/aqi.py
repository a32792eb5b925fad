"""The US air quality index scale and the health limits that reports compare against."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, log, when

AQI_MIN, AQI_MAX = 0.0, 500.0

# Inclusive upper bound of each US AQI category; the top category is unbounded.
CATEGORY_BOUNDS = {
    "Good": 50,
    "Moderate": 100,
    "Unhealthy for Sensitive Groups": 150,
    "Unhealthy": 200,
    "Very Unhealthy": 300,
}
TOP_CATEGORY = "Hazardous"
CATEGORIES = (*CATEGORY_BOUNDS, TOP_CATEGORY)
UNKNOWN_CATEGORY = "Unknown"

POLLUTED_THRESHOLD = CATEGORY_BOUNDS["Moderate"]
UNHEALTHY_THRESHOLD = CATEGORY_BOUNDS["Unhealthy for Sensitive Groups"]

# Health limits for mean particulate matter concentrations, in micrograms per cubic metre.
PARTICULATE_LIMITS = {"pm2_5": 15.0, "pm10": 45.0}
# The health guideline for the eight-hour mean of ozone, in the same unit.
OZONE_8H_LIMIT = 100.0

# Added before the log transform, so that days with very low AQI do not become outliers.
_LOG_OFFSET = 10.0


def aqi_category(us_aqi: Column) -> Column:
    """Map an AQI value to its category label; null is labelled as unknown."""
    label = when(us_aqi.isNull(), UNKNOWN_CATEGORY)
    for category, upper_bound in CATEGORY_BOUNDS.items():
        label = label.when(us_aqi <= upper_bound, category)
    return label.otherwise(TOP_CATEGORY)


def is_valid_aqi(us_aqi: Column) -> Column:
    """Check whether an AQI value is within the valid range, inclusive."""
    return us_aqi.between(AQI_MIN, AQI_MAX)


def log_aqi(us_aqi: Column) -> Column:
    """Log-transform the AQI so daily changes are comparable across clean and polluted cities."""
    return log(us_aqi + _LOG_OFFSET)


def aqi_from_log(log_value: Column) -> Column:
    """Invert the `log_aqi` transform."""
    return exp(log_value) - _LOG_OFFSET
