"""Grid-based fixed-radius neighbour search that avoids comparing all pairs of points.

Grid cells are sized so that any two points in the same cell are within the radius. That leaves
checking whether two neighbouring cells contain such a pair, which a few probe points per cell
usually resolve. Otherwise, both cells are halved along every axis, pairs of boxes that are too far
apart are pruned, and the rest are probed again. The result is exact.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    lit,
    size,
    transform,
)

from hazeline.functions.geo import AXES, grid_cell, squared_distance
from hazeline.storage import checkpoint_rows

_PROBES_PER_BOX = 24
# A cell's three coordinates are packed into one integer, which is valid for radii of 20 m or more.
_STRIDES = (1 << 42, 1 << 21, 1)
_MIN_RADIUS_KM = 0.02


def cell_id(point: Column, radius_km: float) -> Column:
    """Return the ID of the grid cell containing a point. The cell diagonal equals `radius_km`."""
    if radius_km < _MIN_RADIUS_KM:
        raise ValueError(f"the reach must be at least {_MIN_RADIUS_KM} km")
    cell = grid_cell(point, _cell_side(radius_km))
    return sum(cell[axis] * stride for axis, stride in zip(AXES, _STRIDES))


def find_linked_cells(
    locations_df: DataFrame, group_col: str, radius_km: float
) -> DataFrame:
    """Find the cell pairs ``a``, ``b`` in each group that have points at most `radius_km` apart.

    `locations_df` must have ``point`` and ``cell`` columns, and should be checkpointed.
    """
    points_df = locations_df.select(group_col, "cell", "point").distinct()
    link_key = [group_col, "a", "b"]
    side_km = _cell_side(radius_km)
    boxes_df = _build_boxes(points_df, group_col, side_km)
    pairs_df = (
        _select_endpoint(boxes_df, group_col, "a")
        .join(_neighbour_cell_pairs(locations_df), "a")
        .join(_select_endpoint(boxes_df, group_col, "b"), [group_col, "b"])
    )
    link_dfs = []
    while True:
        probed_df = _probe_pairs(pairs_df, side_km, radius_km)
        probed_df = checkpoint_rows(
            probed_df.select(*link_key, "a_box", "b_box", "hit")
        )
        link_dfs.append(probed_df.filter("hit").select(*link_key).distinct())
        if probed_df.filter("NOT hit").isEmpty():
            return reduce(DataFrame.union, link_dfs)
        unresolved_df = (
            probed_df.filter("NOT hit")
            .join(link_dfs[-1], link_key, "left_anti")
            .drop("hit")
        )
        side_km /= 2
        boxes_df = _build_boxes(points_df, group_col, side_km)
        pairs_df = (
            unresolved_df.withColumnsRenamed({"a_box": "a_parent", "b_box": "b_parent"})
            .join(
                _select_endpoint(boxes_df, group_col, "a"), [group_col, "a", "a_parent"]
            )
            .join(
                _select_endpoint(boxes_df, group_col, "b"), [group_col, "b", "b_parent"]
            )
        )


def _cell_side(radius_km: float) -> float:
    return radius_km / math.sqrt(len(AXES))


def _neighbour_cell_pairs(locations_df: DataFrame) -> DataFrame:
    """Return pairs of non-empty cells ``a`` < ``b`` at most two grid steps apart on every axis."""
    offsets = product(range(-2, 3), repeat=len(AXES))
    id_deltas = [
        sum(step * stride for step, stride in zip(offset, _STRIDES))
        for offset in offsets
    ]
    positive_deltas = expr(
        f"array({', '.join(f'{delta}L' for delta in id_deltas if delta > 0)})"
    )
    cells_df = locations_df.select(col("cell").alias("a")).distinct()
    candidates_df = cells_df.withColumn(
        "b", explode(transform(positive_deltas, lambda x: col("a") + x))
    )
    return candidates_df.join(cells_df.withColumnRenamed("a", "b"), "b", "left_semi")


def _build_boxes(points_df: DataFrame, group_col: str, side_km: float) -> DataFrame:
    """Collect probe points for each non-empty box. Spark applies the limit before the shuffle."""
    point = col("point")
    key_cols = (group_col, "cell", "parent", "box")
    grid_cols = {
        "parent": grid_cell(point, side_km * 2),
        "box": grid_cell(point, side_km),
    }
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(point))
    numbered_df = points_df.withColumns(grid_cols).withColumn("number", row_number)
    probes_df = numbered_df.filter(col("number") <= _PROBES_PER_BOX)
    return probes_df.groupBy(*key_cols).agg(collect_list(point).alias("probes"))


def _select_endpoint(boxes_df: DataFrame, group_col: str, endpoint: str) -> DataFrame:
    prefixed_cols = (
        col(name).alias(f"{endpoint}_{name}") for name in ("parent", "box", "probes")
    )
    return boxes_df.select(group_col, col("cell").alias(endpoint), *prefixed_cols)


def _probe_pairs(pairs_df: DataFrame, side_km: float, radius_km: float) -> DataFrame:
    """Keep box pairs whose probes are within the radius (``hit``) or whose other points may be."""
    steps = (F.abs(col("a_box")[axis] - col("b_box")[axis]) for axis in AXES)
    gaps = (greatest(step - 1, lit(0)) for step in steps)
    is_near = sum(F.pow(gap * side_km, 2) for gap in gaps) <= radius_km**2
    is_hit = exists(
        "a_probes",
        lambda a: exists("b_probes", lambda b: squared_distance(a, b) <= radius_km**2),
    )
    at_probe_limit = greatest(size("a_probes"), size("b_probes")) == _PROBES_PER_BOX
    return (
        pairs_df.filter(is_near)
        .withColumn("hit", is_hit)
        .filter(at_probe_limit | col("hit"))
    )
