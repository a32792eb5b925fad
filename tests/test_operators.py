"""Test the generic operators against brute-force reference implementations."""

import json
import math
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, xxhash64

from hazeline.operators import order_statistics, proximity, spells
from hazeline.operators.components import connected_components
from hazeline.operators.documents import with_json_object
from hazeline.operators.keyed import semi_join, anti_join, pick_per_key
from hazeline.operators.least_squares import fit_linear, fit_linear_per_group
from hazeline.operators.series import expand_range
from tests import awkward
from tests.builders import (
    count_size_estimate_digits,
    make_df,
    collect_sorted_rows,
    settings,
)


def is_json_object(text: str | None) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except (TypeError, ValueError):
        return False


def test_json_validation_matches_strict_parser(spark):
    # Fuzz a synthetic API response with random corruptions.
    rng = Random(1)
    valid_json = '{"x": -1.5e3, "current": {"time": "a\\"b", "pm10": 12, "more": [1, {}]}, "y": null}'
    texts = [
        valid_json,
        *awkward.NON_OBJECT_BODIES,
        '{"x": NaN}',
        '{"x": 1,}',
        '{},{"_seal": "0"}]',
    ]
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices('{}[]",:\\ 0a\n', k=rng.randrange(3)))
        texts.append(
            valid_json[:start] + noise + valid_json[start + rng.choice([0, 1, 2, 99]) :]
        )
    documents = make_df(spark, "body string", [(text,) for text in texts])
    parsed = with_json_object(
        documents, "body", "x string, current struct<pm10 string>", "answer"
    )
    is_valid = dict(parsed.select("body", col("answer").isNotNull()).collect())
    assert {text for text in texts if is_valid[text] != is_json_object(text)} == set()


def test_pick_per_key_keeps_whole_rows_and_breaks_ties_on_remaining_columns(spark):
    df = make_df(
        spark,
        "value double, key int, version int",
        [
            (5.0, 1, 1),
            (None, 1, 2),
            (None, 2, 1),
            (3.0, 2, 1),
            (3.0, 2, 1),
            (7.0, None, None),
        ],
    )
    greatest = pick_per_key(df, ["key"], ["version"], count_as="copies")
    assert collect_sorted_rows(greatest) == [
        (None, 1, 2, 2),
        (3.0, 2, 1, 3),
        (7.0, None, None, 1),
    ]
    least = pick_per_key(df, ["key"], ["version"], least=True)
    assert collect_sorted_rows(least, "key", "value") == [
        (None, 7.0),
        (1, 5.0),
        (2, None),
    ]


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = make_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    right_df = make_df(spark, "key int", [(1,), (None,)])
    assert collect_sorted_rows(semi_join(left_df, right_df, ["key"])) == [
        (None,),
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(anti_join(left_df, right_df, ["key"])) == [(2,)]


def test_expand_range_emits_each_value_once_across_blocks(spark):
    numbers = expand_range(spark.range(1), lit(-5), lit(29_995), "number")
    assert sorted(numbers.toArrow()["number"].to_pylist()) == list(range(-5, 29_996))


@pytest.fixture(scope="module")
def samples() -> dict[int, list[float]]:
    rng = Random(2)
    return {
        1: [7.0],
        2: [0.0, -0.0, 1e-300, -1e300, 1e300, -2.5],
        3: [100 + rng.random() * 1e-9 for _ in range(100)],
        4: [rng.gauss(0, 50) for _ in range(1001)] + [3.0] * 500,
    }


@pytest.fixture
def sample_rows(spark, samples):
    rows = [(key, value) for key, values in samples.items() for value in values]
    return make_df(spark, "key int, value double", [*rows, (1, None), (5, None)])


def test_percentiles_are_exact(sample_rows, samples):
    percents = (1, 7, 50, 98, 100)
    ranks = {
        f"p{percent}": order_statistics.nearest_rank(percent) for percent in percents
    }
    counts = order_statistics.value_counts(sample_rows, ["key"], "value")
    assert collect_sorted_rows(
        order_statistics.values_at_ranks(counts, ["key"], "value", ranks)
    ) == [
        (
            key,
            len(values),
            *(sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in percents),
        )
        for key, values in samples.items()
    ]


@pytest.mark.parametrize("rows_per_task", [10_000, 50])
def test_column_quantiles_are_exact_for_groups_of_any_size(
    sample_rows, samples, rows_per_task
):
    df = sample_rows.selectExpr(
        "nullif(key, 4) AS key", "value", "double(NULL) AS never"
    )
    ranks = {"p90": order_statistics.nearest_rank(90)}
    quantiles = order_statistics.column_quantiles(df, "key", ranks, rows_per_task)
    assert collect_sorted_rows(quantiles.fillna(4, "key")) == [
        (
            key,
            "value",
            len(values),
            sorted(values)[math.ceil(len(values) * 90 / 100) - 1],
        )
        for key, values in samples.items()
    ]


def test_medians_are_exact(sample_rows, samples):
    expected = [
        (key, len(values), statistics.median(values)) for key, values in samples.items()
    ]
    assert (
        collect_sorted_rows(
            order_statistics.median_per_key(sample_rows, ["key"], "value")
        )
        == expected
    )


@pytest.mark.parametrize("rows_per_task", [10_000, 50, 0])
def test_descending_rank_is_one_plus_count_of_greater_values(
    sample_rows, samples, rows_per_task
):
    ranked = order_statistics.with_descending_rank(
        sample_rows, ["key"], col("value"), "rank", rows_per_task
    )
    assert ranked.count() == sample_rows.count()
    for key, value, rank in ranked.collect():
        assert rank == (
            None if value is None else 1 + sum(other > value for other in samples[key])
        )


def find_components_by_flood_fill(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_task", [10_000, 40])
def test_connected_components_of_chains_stars_and_random_graphs(spark, edges_per_task):
    rng = Random(3)
    graphs = {
        1: [(node, node + 1) for node in range(-100, 100)],
        2: [(0, node) for node in range(1, 150)] + [(500, 500), (600, 601), (601, 600)],
        3: [(rng.randrange(300), rng.randrange(300)) for _ in range(170)],
    }
    rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    edges = make_df(spark, "graph int, a bigint, b bigint", rows)
    actual = {graph: defaultdict(list) for graph in graphs}
    for graph, node, component in connected_components(
        edges, "graph", edges_per_task
    ).collect():
        actual[graph][component].append(node)
    for graph, edges in graphs.items():
        expected = sorted(map(sorted, find_components_by_flood_fill(edges)))
        assert sorted(map(sorted, actual[graph].values())) == expected


def test_star_graph_does_not_cause_partition_skew(spark):
    nodes = spark.range(6000).toDF("b")
    # Use the node with the smallest hash as the hub, since all its neighbours merge into it.
    hub = nodes.orderBy(xxhash64("b", lit(0))).first().b
    star = nodes.withColumns({"graph": lit(0), "a": lit(hub).cast("long")})
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
    }
    with settings(spark, fixed_partitions_conf):
        labels = connected_components(star, "graph", edges_per_task=0)
        actual = labels.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual.node) == list(range(6000)) and set(actual.component) == {hub}
    assert actual.task.value_counts().max() < 2 * 6000 / 12


def test_size_estimates_stay_bounded_when_contracting_long_chain(spark):
    chain = spark.range(100).selectExpr("0 AS graph", "id AS a", "id + 1 AS b")
    labels = connected_components(chain, "graph", edges_per_task=0)
    assert collect_sorted_rows(labels.groupBy("component").count(), "count") == [(101,)]
    assert count_size_estimate_digits(labels) < 100


def test_dense_cell_links_match_brute_force(spark):
    rng = Random(4)

    def make_points(
        x_min: float, x_max: float, y_max: float, count: int
    ) -> list[tuple]:
        return [
            (rng.uniform(x_min, x_max), rng.uniform(0, y_max), 1.0)
            for _ in range(count)
        ]

    groups = {
        "just apart": make_points(1, 8, 20, 200) + make_points(58.01, 70, 20, 200),
        "one bridge": make_points(1, 7, 20, 200)
        + make_points(59, 70, 20, 200)
        + [(8, 27, 1), (57.99, 27, 1)],
        "one spot": [(3.0, 3.0, 1.0)] * 300 + [(52.9, 3.0, 1.0), (3.0, 53.1, 1.0)],
        "scattered": make_points(-150, 150, 200, 400),
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    points_df = (
        make_df(spark, "name string, x double, y double, z double", rows)
        .select("name", struct("x", "y", "z").alias("point"))
        .withColumn("cell", proximity.cell_id(col("point"), 50))
    )
    point_rows = points_df.distinct().orderBy("cell").collect()
    expected = {
        (name, cell, other_cell)
        for (name, point, cell), (other_name, other, other_cell) in combinations(
            point_rows, 2
        )
        if name == other_name and cell != other_cell and math.dist(point, other) <= 50
    }
    assert collect_sorted_rows(
        proximity.find_linked_cells(points_df, "name", 50)
    ) == sorted(expected)
    linked_groups = [name for name, *_ in sorted(expected) if name != "scattered"]
    assert linked_groups == ["one bridge", "one spot"]


def test_merged_spells_are_independent_of_event_batching(spark):
    rng = Random(5)
    minutes = sorted(rng.randrange(0, 6000, 30) for _ in range(70))
    expected = []
    for minute in minutes:
        if not expected or minute - expected[-1][-1] > 120:
            expected.append([])
        expected[-1].append(minute)

    def to_timestamp(minute: int) -> datetime:
        return datetime(2025, 3, 8) + timedelta(minutes=minute)

    def build_spells(batch: list[int]):
        events = make_df(
            spark,
            "key int, at timestamp_ntz, value double",
            [(1, to_timestamp(m), m) for m in batch],
        )
        return spells.merge_spells(
            spells.build_partial_spells(events, "key", 2), "key", 2
        )

    merged = spells.merge_spells(
        build_spells(minutes[::2]).union(build_spells(minutes[1::2])), "key", 2
    )
    assert collect_sorted_rows(merged) == [
        (1, to_timestamp(run[0]), to_timestamp(run[-1]), len(run), run[-1])
        for run in expected
    ]


def test_least_squares_handles_constant_and_duplicate_features(spark):
    df = spark.range(50).selectExpr(
        "id / 7 AS x", "x AS twin", "0.1D AS flat", "3 + 2 * x AS y"
    )
    fit = fit_linear(df, ["x", "twin", "flat"], "y")
    max_error = df.agg(F.max(F.abs(fit.prediction() - col("y")))).first()[0]
    assert max_error < 1e-6 and fit.rmse < 1e-4
    assert fit_linear(df.limit(0), ["x"], "y") is None


def test_group_with_zero_variance_feature_has_null_coefficients(spark):
    df = make_df(
        spark,
        "key int, x double, y double",
        [(1, 0, 1), (1, 2, 5), (2, 1, 1), (2, 1, 3)],
    )
    fits = fit_linear_per_group(df, ["key"], ["x"], "y")
    assert collect_sorted_rows(fits, "key", "x", "intercept") == [
        (1, 2.0, 1.0),
        (2, None, None),
    ]
