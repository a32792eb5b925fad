"""The ten warehouse data tests, and queries that return their failing rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from hazeline.frames import with_column_evaluated_once
from hazeline.functions.aqi import AQI_MAX, AQI_MIN, CATEGORIES
from hazeline.plans.warehouse.marts import read_daily_aqi, read_daily_pollutants
from hazeline.plans.warehouse.staging import read_archive_days, read_readings
from hazeline.schemas import CITY_DAY_KEY, POLLUTANTS


@dataclass(frozen=True)
class DataTest:
    """A data test defined by a SQL predicate that matches failing rows; a null result passes.

    If `per` is set, rows are grouped by those columns and the predicate is evaluated on the group
    keys and ``row_count``. The data dictionary lists the test under its `columns`.
    """

    model: str
    name: str
    fails_when: str
    per: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()

    @property
    def node(self) -> str:
        return f"{self.model}.{self.name}"

    def failures(self, df: DataFrame) -> DataFrame:
        target_df = (
            df.groupBy(*self.per).agg(count("*").alias("row_count")) if self.per else df
        )
        return target_df.filter(self.fails_when)


def not_null(model: str, column: str) -> DataTest:
    return DataTest(model, f"{column}_not_null", f"{column} IS NULL", columns=(column,))


def unique_city_day(model: str) -> DataTest:
    is_duplicate = "row_count > 1 AND observed_at IS NOT NULL"
    return DataTest(
        model,
        "observed_at_unique",
        is_duplicate,
        per=CITY_DAY_KEY,
        columns=("observed_at",),
    )


REQUIRED_COLUMNS = {
    "stg_hourly": ("observed_at",),
    "stg_historical": ("observed_at",),
    "mart_daily_aqi": ("observed_at", "us_aqi"),
    "mart_pollutants": ("observed_at",),
}
UNIQUE_CITY_DAY_TESTS = (
    unique_city_day("mart_daily_aqi"),
    unique_city_day("mart_pollutants"),
)
AQI_RANGE_TEST = DataTest(
    "mart_daily_aqi",
    "aqi_range",
    f"us_aqi NOT BETWEEN {AQI_MIN} AND {AQI_MAX}",
    columns=("us_aqi",),
)
ACCEPTED_CATEGORY_TEST = DataTest(
    "mart_daily_aqi",
    "category_accepted",
    f"aqi_category NOT IN {CATEGORIES}",
    per=("aqi_category",),
    columns=("aqi_category",),
)
NON_NEGATIVE_TEST = DataTest(
    "mart_pollutants",
    "non_negative",
    " OR ".join(f"{name} < 0" for name in POLLUTANTS),
    columns=POLLUTANTS,
)
DATA_TESTS = (
    *(
        not_null(model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *UNIQUE_CITY_DAY_TESTS,
    AQI_RANGE_TEST,
    ACCEPTED_CATEGORY_TEST,
    NON_NEGATIVE_TEST,
)

_MODEL_READERS = {
    "stg_hourly": read_readings,
    "stg_historical": read_archive_days,
    "mart_daily_aqi": read_daily_aqi,
    "mart_pollutants": read_daily_pollutants,
}


def count_rows_and_failures(
    models: Mapping[str, DataFrame], tests: tuple[DataTest, ...]
) -> dict[str, int]:
    """Return each model's row count and each test's failure count, keyed by node name.

    A model's row count and row-level tests share one scan; each grouped test needs its own.
    """
    counts = []
    for model, df in models.items():
        model_tests = [test for test in tests if test.model == model]
        conditions = {
            model: "true",
            **{test.node: test.fails_when for test in model_tests if not test.per},
        }
        counts.append(_count_matches(df, conditions))
        counts += [
            _count_matches(test.failures(df), {test.node: "true"})
            for test in model_tests
            if test.per
        ]
    return dict(_union_all(counts).collect())


def find_null_values(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in the given columns of a model, using a single scan."""
    null_columns = (when(col(name).isNull(), name) for name in columns)
    return df.filter(
        " OR ".join(not_null(model, name).fails_when for name in columns)
    ).select(
        lit(model).alias("model"),
        explode(array_compact(array(*null_columns))).alias("column_name"),
        "city_id",
        col("observed_at").cast("date").alias("observed_on"),
    )


def _count_matches(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    counts = (
        struct(lit(node).alias("node"), count_if(expr(condition)).alias("row_count"))
        for node, condition in conditions.items()
    )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null value in the required columns of the staging models and marts."""
    return _union_all(
        find_null_values(model, _MODEL_READERS[model](spark, data_dir), columns)
        for model, columns in REQUIRED_COLUMNS.items()
    )


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate city-day keys in each mart."""
    return _union_all(
        test.failures(_MODEL_READERS[test.model](spark, data_dir)).select(
            lit(test.model).alias("model"), "*"
        )
        for test in UNIQUE_CITY_DAY_TESTS
    )


def accepted_category_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's AQI labels outside the six categories, with row counts and date ranges."""
    # Inlining the rounded mean for every label would make the filter too large to JIT-compile.
    days = with_column_evaluated_once(
        read_daily_aqi(spark, data_dir), "aqi_category", col("aqi_category")
    )
    failures = days.filter(ACCEPTED_CATEGORY_TEST.fails_when)
    return failures.groupBy("city_id", "aqi_category").agg(
        count("*").alias("row_count"),
        F.min("observed_at").alias("first_day"),
        F.max("observed_at").alias("last_day"),
    )


def aqi_range_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the AQI mart whose AQI is out of range."""
    return AQI_RANGE_TEST.failures(read_daily_aqi(spark, data_dir))


def negative_pollutant_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the pollutant mart that contain a negative concentration."""
    return NON_NEGATIVE_TEST.failures(read_daily_pollutants(spark, data_dir))
