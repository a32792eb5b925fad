"""Daily PM2.5 interpolated onto a regular grid to estimate pollution between stations."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sequence,
    struct,
    when,
)

from hazeline.functions.geo import EARTH_RADIUS_KM, great_circle_km, is_valid_coordinate
from hazeline.plans.ingest.hourly_upkeep import get_latest_readings
from hazeline.sources.dataset import read_table

CELLS_PER_DEGREE = 10
RADIUS_KM = 25.0
_MIN_DISTANCE_KM = 1.0
_ROWS = 180 * CELLS_PER_DEGREE
_COLUMNS = 360 * CELLS_PER_DEGREE


def interpolate_daily_grid(
    readings: DataFrame, stations: DataFrame, reach_km: float = RADIUS_KM
) -> DataFrame:
    """Interpolate daily PM2.5 per cell by inverse squared distance weighting within `reach_km`.

    `readings` has one row per reading, with its local ``date``. Each station's daily means are
    collected into one array, bounded by the date range, so its distances are computed only once.
    """
    daily_means = (
        readings.filter(col("pm2_5") >= 0)
        .groupBy("station_id", col("date").alias("observed_on"))
        .agg(avg("pm2_5").alias("pm2_5"))
    )
    days_array = collect_list(struct("observed_on", "pm2_5")).alias("days")
    station_series = daily_means.groupBy("station_id").agg(days_array)
    cells = _explode_grid_cells(station_series.join(stations, "station_id"), reach_km)
    weight = (1 / greatest("distance_km", lit(_MIN_DISTANCE_KM)) ** 2).alias("weight")
    return (
        cells.select("grid_row", "grid_col", weight, inline("days"))
        .groupBy("observed_on", "grid_row", "grid_col")
        .agg(
            count("*").alias("station_count"),
            (F.sum(col("weight") * col("pm2_5")) / F.sum("weight")).alias("pm2_5"),
        )
    )


def _explode_grid_cells(stations: DataFrame, reach_km: float) -> DataFrame:
    """Explode each station into one row per cell within `reach_km`, prefiltered by bounding box."""
    latitude = col("latitude")
    longitude = col("longitude")
    angular_radius = reach_km / EARTH_RADIUS_KM

    def to_cell_index(degrees: Column) -> Column:
        return floor(degrees * CELLS_PER_DEGREE).cast("int")

    def to_cell_centre(index_column: str, offset: int) -> Column:
        return (col(index_column) + 0.5) / CELLS_PER_DEGREE - offset

    lat_delta = math.degrees(angular_radius)
    first_row = greatest(to_cell_index(latitude + 90 - lat_delta), lit(0))
    last_row = least(to_cell_index(latitude + 90 + lat_delta), lit(_ROWS - 1))
    # A circle around a pole spans every longitude.
    raw_lon_delta = F.degrees(asin(math.sin(angular_radius) / cos(radians(latitude))))
    lon_delta = when(
        F.abs(latitude) + lat_delta < 90, nanvl(raw_lon_delta, lit(90.0))
    ).otherwise(180)
    first_column = to_cell_index(longitude + 180 - lon_delta)
    last_column = least(
        to_cell_index(longitude + 180 + lon_delta), first_column + _COLUMNS - 1
    )
    distance = great_circle_km(
        latitude,
        longitude,
        to_cell_centre("grid_row", 90),
        to_cell_centre("grid_col", 180),
    )
    return (
        stations.filter(is_valid_coordinate(latitude, longitude))
        .withColumn("grid_row", explode(sequence(first_row, last_row)))
        .withColumn("grid_col", explode(sequence(first_column, last_column)))
        .withColumn("grid_col", pmod("grid_col", lit(_COLUMNS)))
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= reach_km)
    )


def particulate_daily_map(
    spark: SparkSession, data_dir: str, reach_km: float = RADIUS_KM
) -> DataFrame:
    """Return daily station PM2.5 interpolated onto a 0.1-degree grid."""
    readings = get_latest_readings(
        read_table(spark, data_dir, "raw_hourly"), ("pm10", "pm2_5")
    )
    return interpolate_daily_grid(
        readings, read_table(spark, data_dir, "stations"), reach_km
    )
