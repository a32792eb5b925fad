"""Regional smog: clusters of neighbouring cities that are polluted on the same day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from hazeline.functions.aqi import POLLUTED_THRESHOLD
from hazeline.functions.geo import chord_km, is_valid_coordinate, to_cartesian
from hazeline.operators.components import connected_components
from hazeline.operators.proximity import cell_id, find_linked_cells
from hazeline.plans.warehouse.marts import read_daily_aqi
from hazeline.schemas import CITY_DAY_KEY
from hazeline.sources.dataset import read_table
from hazeline.storage import checkpoint_rows


def get_city_points(cities: DataFrame) -> DataFrame:
    """Return the Cartesian ``point`` of each city with valid coordinates."""
    coordinates = col("latitude"), col("longitude")
    valid_cities = cities.filter(is_valid_coordinate(*coordinates))
    return valid_cities.select("city_id", to_cartesian(*coordinates).alias("point"))


def find_smog_clusters(
    daily_aqi: DataFrame,
    cities: DataFrame,
    max_distance_km: float = 50.0,
    threshold: float = POLLUTED_THRESHOLD,
) -> DataFrame:
    """Assign each day's polluted cities to clusters using connected components.

    Two cities are linked if they are at most `max_distance_km` apart. Cities in the same grid cell
    are always linked, so the graph is built over cells and dense areas add no extra edges.
    """
    date_column = "observed_at"
    max_chord_km = chord_km(max_distance_km)
    city_points = get_city_points(cities).withColumn(
        "cell", cell_id(col("point"), max_chord_km)
    )
    polluted_days = daily_aqi.filter(col("us_aqi") > threshold).select(
        *CITY_DAY_KEY, "us_aqi"
    )
    polluted_points = checkpoint_rows(polluted_days.join(city_points, "city_id"))

    components = connected_components(
        find_linked_cells(polluted_points, date_column, max_chord_km), date_column
    )
    labelled = polluted_points.join(
        components.withColumnRenamed("node", "cell"), [date_column, "cell"], "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "cell"))
    clusters = labelled.groupBy(date_column, "component").agg(
        F.min("city_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.max("us_aqi").alias("cluster_peak"),
    )
    clustered = labelled.join(clusters, [date_column, "component"])
    return clustered.select(*CITY_DAY_KEY, "cluster_id", "cluster_size", "cluster_peak")


def regional_smog_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily clusters of cities with an AQI above 100, linking those within 50 km."""
    return find_smog_clusters(
        read_daily_aqi(spark, data_dir), read_table(spark, data_dir, "cities")
    )
