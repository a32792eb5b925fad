"""Connected components for multiple graphs of arbitrary size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hazeline.storage import checkpoint_rows, materialize

EDGES_PER_TASK = 500_000
_NUM_SALTS = 1024


def connected_components(
    edges: DataFrame, group_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edge list with its ``component``, per group.

    While any group has more than `edges_per_task` edges, every node is merged into the minimum-hash
    node of its neighbourhood. This removes a constant fraction of the nodes even in a long chain
    (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).

    A high-degree node may have most of the edges, so every join is salted. A node's row is
    replicated only for the salts that reference it, which adds no more rows than the other side of
    the join has. Broadcast joins are avoided because the broadcasts from all iterations would
    accumulate on the driver.
    """
    merge_maps = []
    while (
        not edges.groupBy(group_col)
        .count()
        .filter(col("count") > edges_per_task)
        .isEmpty()
    ):
        salted = edges.withColumn("salt", _salt("a", "b"))
        merge_maps.append(
            checkpoint_rows(
                _choose_merge_targets(salted, group_col, seed=len(merge_maps))
            )
        )
        edges = materialize(_contract_edges(salted, group_col, merge_maps[-1]))

    labels = _label_small_graphs(edges, group_col)
    for merge_map in reversed(merge_maps):
        labels = checkpoint_rows(_propagate_labels(merge_map, group_col, labels))
    return labels


def _salt(*columns: str) -> Column:
    return pmod(F.hash(*columns), lit(_NUM_SALTS))


def _collect_salts() -> Column:
    return collect_set("salt").alias("salts")


def _explode_salts(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("salt", explode("salts")).drop("salts")


def _choose_merge_targets(edges: DataFrame, group_col: str, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(name, lit(seed)).alias("priority"), col(name).alias("target"))
        for name in "ab"
    )
    node = explode(array("a", "b")).alias("node")
    candidates = edges.select(group_col, node, "salt", least(*endpoints).alias("end"))
    target = F.min("end")["target"].alias("target")
    return candidates.groupBy(group_col, "node").agg(target, _collect_salts())


def _contract_edges(
    edges: DataFrame, group_col: str, merge_map: DataFrame
) -> DataFrame:
    targets = _explode_salts(merge_map).hint("merge")
    for endpoint in "ab":
        joined = edges.join(
            targets.withColumnRenamed("node", endpoint), [group_col, endpoint, "salt"]
        )
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    ordered = edges.select(
        group_col, least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _propagate_labels(
    merge_map: DataFrame, group_col: str, labels: DataFrame
) -> DataFrame:
    """Give each merged node its target's label, or the target's id if it has no edges left."""
    salted_nodes = merge_map.select(
        group_col, "node", "target", _salt("node").alias("salt")
    )
    target_salts = salted_nodes.groupBy(group_col, "target").agg(_collect_salts())
    targets = labels.withColumnRenamed("node", "target").hint("merge")
    salted_labels = _explode_salts(
        target_salts.join(targets, [group_col, "target"])
    ).hint("merge")
    joined = salted_nodes.join(salted_labels, [group_col, "target", "salt"], "left")
    return joined.select(
        group_col, "node", coalesce("component", "target").alias("component")
    )


def _label_small_graphs(edges: DataFrame, group_col: str) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def label_components(key: tuple, graph: pa.Table) -> pa.Table:
        nodes, indices = np.unique(
            [graph["a"].to_numpy(), graph["b"].to_numpy()], return_inverse=True
        )
        a, b = indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        columns = [pa.repeat(key[0], len(nodes)), nodes, nodes[root]]
        return pa.table(columns, names=[group_col, "node", "component"])

    schema = f"{group_col} {edges.schema[group_col].dataType.simpleString()}, node bigint, component bigint"
    return edges.groupBy(group_col).applyInArrow(label_components, schema)
