"""Clustering of vectors around centroids, in exact integer arithmetic.

Vectors become integers, so sums and comparisons don't depend on the order in
which tasks finish.  Two centroids are told apart by the plane halfway between
them: an integer normal and a threshold say on which side a vector lies.  Each
vector runs through a tournament of such tests, one for every centroid but the
first, and only the distance to the winner is worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.llm.common import stored

#: Scaled components stay below this, so that no sum over a vector leaves 64 bits.
LARGEST = 1 << 25


def whole_vectors(vectors: pa.ListArray, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and their components as floor(scale * x)."""
    lengths = np.where(vectors.is_null().to_numpy(False), -1, vectors.value_lengths().fill_null(0).to_numpy(False))
    places = np.flatnonzero(lengths == dimensions)
    values = vectors.take(pa.array(places)).flatten().cast(pa.float64()).fill_null(float("nan"))
    scaled = np.floor(values.to_numpy(False).reshape(-1, dimensions) * scale)
    usable = (np.abs(scaled) < LARGEST).all(axis=1)
    return places[usable], scaled[usable].astype(np.int64)


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds: x is nearer to i than to j when x @ normals[i, j] < thresholds[i, j]."""
    squares = (centroids**2).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centroid, the smaller one where two are as near."""
    normals, thresholds = bisectors(centroids)
    winners = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("nd,nd->n", points, normals[winners, rival]) - thresholds[winners, rival]
        winners[side > 0] = rival
    return winners


def squared_distances(points: np.ndarray, centroids: np.ndarray, winners: np.ndarray) -> np.ndarray:
    return ((points - centroids[winners]) ** 2).sum(axis=1)


def _sums(centroids: np.ndarray, scale: int):
    """Per task and centroid, the number of its vectors and the sum of each component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, dimensions = centroids.shape
        sums, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            points = whole_vectors(batch.column(0), dimensions, scale)[1]
            winners = nearest(points, centroids)
            sizes += np.bincount(winners, minlength=count)
            for cluster in np.unique(winners):
                sums[cluster] += points[winners == cluster].sum(axis=0)
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": np.repeat(np.arange(count), dimensions),
                "component": np.tile(np.arange(dimensions), count),
                "total": sums.ravel(),
                "n": np.repeat(sizes, dimensions),
            }
        )

    return add


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; one without vectors stays."""
    sums = vectors.mapInArrow(_sums(centroids, scale), "cluster long, component long, total long, n long")
    moved = centroids.copy()
    # One row for each centroid and component, however many vectors there are.
    totals = sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    for row in totals.where("n > 0").collect():
        moved[row["cluster"], row["component"]] = row["total"] // row["n"]
    return moved


def _first_centroids(
    vectors: DataFrame, id_column: str, vector_column: str, count: int, dimensions: int, scale: int, seed: int
) -> np.ndarray:
    """The usable vectors whose ids have the smallest hashes, in the order of these."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, points = whole_vectors(batch.column(1), dimensions, scale)
            flat = pa.array(points.ravel())
            ends = pa.array(np.arange(len(points) + 1, dtype=np.int32) * dimensions)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.ListArray.from_arrays(ends, flat)], ["hash", "point"]
            )

    key = F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string"))
    hashed = vectors.select(F.sha2(key.cast("binary"), 256).alias("hash"), vector_column)
    first = hashed.mapInArrow(usable, "hash string, point array<long>").orderBy(F.asc_nulls_last("hash"), "point")
    return np.array([row["point"] for row in first.limit(count).collect()], np.int64).reshape(-1, dimensions)


def fit_centroids(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    count: int = 8,
    dimensions: int = 64,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> np.ndarray:
    """``count`` centroids as rows of integers, after ``rounds`` of assigning and averaging.

    They start as the vectors whose ids have the smallest hashes.  Only sums for
    each centroid reach the driver.  Fewer usable vectors give fewer centroids.
    """
    centroids = _first_centroids(vectors, id_column, vector_column, count, dimensions, scale, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(vectors.select(vector_column), centroids, scale)
    return centroids


def _assigned(centroids: np.ndarray, scale: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, points = whole_vectors(batch.column(1), centroids.shape[1], scale)
            winners = nearest(points, centroids) if len(points) else np.zeros(0, np.int64)
            distances = squared_distances(points, centroids, winners)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array(winners.astype(np.int32)), pa.array(distances)],
                ["id", "cluster", "distance"],
            )

    return assign


def cluster_vectors(
    vectors: DataFrame,
    centroids: np.ndarray,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """The cluster of every usable vector, and how tight the clusters are.

    Returns the id column, ``cluster``, ``distance`` (squared, in scaled units),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid``.  A vector is usable when it has as many
    components as the centroids, none of them null, infinite, not a number or
    so large that floor(scale * x) reaches 2 ** 25; others have no row.
    Repeated rows and null ids are kept as they are.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_column].dataType.simpleString()
    found = stored(
        vectors.select(F.col(id_column).alias("id"), vector_column).mapInArrow(
            _assigned(centroids, scale), f"id {id_type}, cluster int, distance long"
        ),
        "clustered-vectors",
    )
    sums = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), centroid.tolist()) for i, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    # One row for each centroid.
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
