"""Test that skew handling preserves results and that query plans have no bottlenecks."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazeline import queries
from hazeline.operators import skew
from hazeline.plans.quality.sensors import detect_peer_outliers
from hazeline.plans.warehouse.marts import read_daily_aqi
from hazeline.plans.warehouse.staging import read_readings
from tests.builders import make_df, collect_sorted_rows, settings
from tests.comparison import assert_same_rows, run_reference_sql

REPORTS = [
    name
    for name in queries.__all__
    if re.search(r"\.(quality|insights)\.", getattr(queries, name).__module__)
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_by_key_and_skew_flag(df: DataFrame, limit: int) -> list[tuple]:
    flagged_df = skew.transform_by_group_size(
        df,
        "key",
        within_task=lambda regular_df: regular_df.withColumn("huge", lit(False)),
        across_tasks=lambda skewed_df: skewed_df.withColumn("huge", lit(True)),
        limit=limit,
    )
    return collect_sorted_rows(flagged_df.groupBy("key", "huge").count())


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_each_group_is_routed_to_exactly_one_path(spark, limit):
    sizes = {None: 2, 1: 1, 3: 3}
    df = make_df(
        spark, "key int", [(key,) for key, size in sizes.items() for _ in range(size)]
    )
    assert count_by_key_and_skew_flag(df, limit) == [
        (key, size > limit, size) for key, size in sizes.items()
    ]


def test_too_many_hot_keys_route_all_groups_to_skew_path(spark):
    df = make_df(spark, "key int", [(1,), (2,), (2,), (3,), (3,)])
    with patch.object(skew, "_MOST_NAMED_GROUPS", 1):
        assert count_by_key_and_skew_flag(df, limit=1) == [
            (1, True, 1),
            (2, True, 2),
            (3, True, 2),
        ]


def test_peer_outliers_match_reference_when_city_exceeds_stations_per_task(
    spark, awkward_dir
):
    outliers = detect_peer_outliers(
        read_readings(spark, awkward_dir), stations_per_task=4
    )
    assert_same_rows(outliers, run_reference_sql("station_peer_outliers", awkward_dir))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_single_partition_sorts(
    spark, empty_dir, plan_of, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(getattr(queries, name)(spark, empty_dir))
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    # Only partial aggregates (one row per task) may be shuffled to a single partition.
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\], functions=\[partial_", child_node)


def test_aqi_mart_prunes_columns_and_aggregates_before_shuffle(
    spark, empty_dir, plan_of
):
    plan = plan_of(read_daily_aqi(spark, empty_dir).filter("city_id = 7"))
    hourly_columns = "city_id:bigint,timestamp:string,us_aqi:double,european_aqi:double"
    assert f"ReadSchema: struct<{hourly_columns}>" in plan
    assert plan.count("EqualTo(city_id,7)") == 2
    assert plan.count("Exchange") == 2
    assert plan.rindex("Exchange") < plan.index("partial_sum")
