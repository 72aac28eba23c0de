"""Centroid clustering of embeddings in whole numbers, with a table of distances to fixed pivots.

Components are rounded down to whole numbers, so all sums and squared distances are exact and a
result never depends on how rows are partitioned.  Each vector's distances to a few fixed pivots
are stored once.  In every round the difference of a vector's and a centroid's distance to the
same pivot is a lower bound of the distance between the two; only centroids that this leaves
within reach of the best one so far are measured exactly.  A round sends one sum per cluster and
task to the driver, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
# Squared distances of components below this bound fit 64 bits for up to 64 dimensions.
COMPONENT_BOUND = 1 << 27
_NOT_NEAREST = np.iinfo(np.int64).max
_ROUNDING = 1e-12
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot."""
    return np.sqrt(np.stack([_squared(vectors, pivot) for pivot in pivots], axis=1).astype(np.float64))


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      centroid_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number among equals, and its squared distance."""
    bound = np.zeros((len(vectors), len(centroids)))
    for pivot in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - centroid_pivots[:, pivot]), out=bound)
    best = np.sqrt(_squared(vectors, centroids[bound.argmin(axis=1)]).astype(np.float64))
    slack = _ROUNDING * (to_pivots.max(axis=1) + centroid_pivots.max() + best)
    row, centroid = np.nonzero(bound <= (best + slack)[:, None])
    distance = np.full(bound.shape, _NOT_NEAREST)
    distance[row, centroid] = _squared(vectors[row], centroids[centroid])
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(vectors)), cluster]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the ``components``, floor(``scale`` x), of the vectors with exactly
    ``dimensions`` components, none of them null, infinite, NaN or too large for exact distances."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < COMPONENT_BOUND / scale))
    return (embeddings.where((F.size("embedding") == dimensions) & sound)
            .select(F.col("vec_id").cast("long"), scaled.cast("array<long>").alias("components")))


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Assign every vector of ``embeddings`` (``vec_id``, ``embedding``) to one of ``clusters``.

    The vectors whose hashed ids come first are both the first centroids and the pivots.  Each
    round assigns all vectors and moves every centroid that has any to their mean, rounded down.
    Per vector: ``vec_id``, ``cluster``, its squared ``distance``, that summed over its cluster
    (``cluster_inertia``) and over all vectors (``inertia``), and a hash of the centroid.

    Vectors that :func:`whole_vectors` leaves out have no row.  Repeated rows are vectors of their
    own; with fewer vectors than clusters each starts one; an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, dimensions, scale)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = vectors.orderBy(F.asc_nulls_last(place), "components").limit(clusters).collect()
    if not starts:
        return spark.createDataFrame([], RESULT)
    pivots = centroids = np.array([row["components"] for row in starts], np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = pivot_distances(_matrix(batch["components"]), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(own)], names=["vec_id", "components", "to_pivots"])

    table = stored(vectors.mapInArrow(measure, "vec_id long, components array<long>, to_pivots array<double>"), "pivot_table")

    for _ in range(rounds):
        moved = _moved(table, centroids, pivots)
        if (moved == centroids).all():
            break  # later rounds would change nothing either
        centroids = moved

    to_pivots = pivot_distances(centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest_centroids(_matrix(batch["components"]), _matrix(batch["to_pivots"]), centroids, to_pivots)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    assigned = stored(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    summary = spark.createDataFrame([(i, own, sum(inertia.values()), hashes[i]) for i, own in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    to_pivots = pivot_distances(centroids, pivots)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch["components"])
                cluster, _ = nearest_centroids(vectors, _matrix(batch["to_pivots"]), centroids, to_pivots)
                for i in np.unique(cluster):
                    own = vectors[cluster == i]
                    counts[i] += len(own)
                    sums[i] += own.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts)), pa.int32()), pa.array(counts), _lists(sums)],
                                         names=["cluster", "vectors", "sums"])

    parts = table.mapInArrow(add_up, "cluster int, vectors long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("vectors"), *[F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])])
    moved = centroids.copy()
    for cluster, number, *sums in totals.collect():
        if number:
            moved[cluster] = [total // number for total in sums]
    return moved
