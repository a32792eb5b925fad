"""K-means that runs several initialisations (starts) at once.

A single start can converge to a poor local optimum. MLlib would need a full series of passes for
each additional start, and fails if there are fewer distinct points than clusters. Here each pass
over the points updates all starts, and collects only their centroids.
"""

import json
import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

log = logging.getLogger(__name__)

Centroids = list[list[float]]

_TOLERANCE = 1e-5


def fit_centroids(
    points: DataFrame,
    vector_col: str,
    n_clusters: int,
    starts: int = 8,
    max_passes: int = 100,
) -> Centroids:
    """Return the sorted centroids of the lowest-cost start, at most one per distinct point.

    The result is deterministic. If the centroids have not converged after `max_passes`, they are
    returned as they are and a warning is logged.
    """
    candidates = _init_centroids(points, vector_col, n_clusters, starts)
    if not candidates[0]:
        return []
    mean = mean_vector(vector_col, len(candidates[0][0])).alias("mean")
    for _ in range(max_passes):
        assigned = _with_nearest_centroid(points, vector_col, candidates).groupBy(
            "start", "cluster"
        )
        stats = sorted(
            assigned.agg(mean, F.sum("squared_distance").alias("cost")).collect()
        )
        by_start = [
            [row for row in stats if row.start == start] for start in range(starts)
        ]
        best = min(
            range(starts), key=lambda start: sum(row.cost for row in by_start[start])
        )
        previous = candidates[best]
        candidates = [[row.mean for row in rows] for rows in by_start]
        current = candidates[best]
        if len(previous) == len(current) and np.allclose(
            previous, current, rtol=0, atol=_TOLERANCE
        ):
            break
    else:
        log.warning("k-means did not converge in %d passes", max_passes)
    return sorted(current)


def with_cluster(points: DataFrame, vector_col: str, centroids: Centroids) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid."""
    return _with_nearest_centroid(points, vector_col, [centroids]).select(
        *points.columns, "cluster"
    )


def mean_vector(vector_col: str, n_dims: int) -> Column:
    return array(*(avg(col(vector_col)[i]) for i in range(n_dims)))


def squared_distance(vector: Column | str, other: Column | str) -> Column:
    diffs = zip_with(vector, other, lambda a, b: a - b)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _init_centroids(
    points: DataFrame, vector_col: str, n_clusters: int, starts: int
) -> list[Centroids]:
    """Choose initial centroids with k-means++.

    Points are weighted by their squared distance to the nearest centroid chosen so far. Each gets
    a hash-derived exponential sampling key with that weight as its rate, and the lowest is chosen.
    """
    centroids: list[Centroids] = [[] for _ in range(starts)]
    for draw in range(n_clusters):
        uniform = xxhash64(vector_col, "start", lit(draw)) / 2.0**64 + 0.5
        sampling_key = try_divide(
            -F.log(uniform), coalesce("squared_distance", lit(1.0))
        )
        by_start = _with_nearest_centroid(points, vector_col, centroids).groupBy(
            "start"
        )
        sampled = by_start.agg(
            min_by(vector_col, sampling_key).alias("winner")
        ).dropna()
        for start, centroid in sampled.collect():
            centroids[start].append(centroid)
    return centroids


def _with_nearest_centroid(
    points: DataFrame, vector_col: str, candidates: list[Centroids]
) -> DataFrame:
    """Return the nearest ``cluster`` and its ``squared_distance`` for each point and ``start``."""
    literal = from_json(lit(json.dumps(candidates)), "array<array<array<double>>>")
    distances = transform(
        "_centres",
        lambda centroid, index: struct(
            squared_distance(vector_col, centroid).alias("squared_distance"),
            index.alias("cluster"),
        ),
    )
    exploded = points.select("*", posexplode(literal).alias("start", "_centres"))
    return exploded.select(
        *points.columns, "start", inline(array(array_min(distances)))
    )
