"""Clusters of vectors around centroids, in exact whole numbers.

The nearest centroid is found by Orchard's search. Every centroid has a list of
the others by distance. A vector walks the list of its current centroid, jumps to the list
of a closer one as soon as it meets it, and stops where the list goes on beyond twice
its own distance: by the triangle inequality nothing further can be as close. All vectors of a batch
walk at the same time, so numpy does each step for all of them.

Each round sums the vectors of a cluster within the tasks first, and only a row per task,
cluster and component is shuffled. The driver holds nothing but the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import saved
from rivulet.sources.tables import read_table

CLUSTERS, ROUNDS, COMPONENTS, SCALE = 40, 5, 64, 256
#: Beyond this size of a scaled component, squared distances may not fit 64 bits.
LARGEST = 1 << 27
#: Vectors that walk at the same time.
ROWS = 8192


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows of equal place."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid all centroids by distance, itself first, and these squared distances."""
    between = np.stack([distances(centroids, centroid[None]) for centroid in centroids])
    between[np.diag_indices(len(centroids))] = -1
    order = np.argsort(between, axis=1, kind="stable")
    return order, np.take_along_axis(between, order, 1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, of equally near ones the first, and its squared distance."""
    order, between = lists or neighbour_lists(centroids)
    best = np.full(len(vectors), int(between.sum(axis=1).argmin()))  # the most central one
    least = distances(vectors, centroids[best])
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[np.arange(len(vectors)), best] = True
    walking, place = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
    while True:
        # Distances are squared, so twice the distance is four times as much.
        walking = walking[place[walking] < len(centroids)]
        walking = walking[between[best[walking], place[walking]] <= 4 * least[walking]]
        if not len(walking):
            return best, least
        met = order[best[walking], place[walking]]
        place[walking] += 1
        new = ~visited[walking, met]
        rows, met = walking[new], met[new]
        visited[rows, met] = True
        found = distances(vectors[rows], centroids[met])
        closer = (found < least[rows]) | ((found == least[rows]) & (met < best[rows]))
        rows = rows[closer]
        best[rows], least[rows], place[rows] = met[closer], found[closer], 1


def _scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        vectors = np.floor(np.array(batch["vector"].tolist(), np.float64).reshape(len(batch), -1) * SCALE)
        if np.abs(vectors).max(initial=0) > LARGEST:
            raise ValueError(f"components beyond {LARGEST // SCALE} can't be clustered exactly")
        yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "packed": [row.tobytes() for row in vectors.astype(np.int32)]})


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            tile = batch.iloc[start : start + ROWS]
            yield tile, np.frombuffer(b"".join(tile["packed"]), np.int32).reshape(len(tile), -1).astype(np.int64)


def _sums(centroids: np.ndarray):
    """What each cluster's vectors of a task add up to."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists, sums, counts = neighbour_lists(centroids), np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, vectors in _tiles(batches):
            found, _ = nearest(vectors, centroids, lists)
            np.add.at(sums, found, vectors)
            counts += np.bincount(found, minlength=len(counts))
        used = np.flatnonzero(counts)
        width = centroids.shape[1]
        yield pd.DataFrame({"cluster": np.repeat(used, width), "component": np.tile(np.arange(width), len(used)), "total": sums[used].ravel(), "vectors": np.repeat(counts[used], width)})

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists = neighbour_lists(centroids)
        for tile, vectors in _tiles(batches):
            found, apart = nearest(vectors, centroids, lists)
            yield pd.DataFrame({"vec_id": tile["vec_id"].astype("Int64"), "cluster": found, "distance": apart})

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of every usable row of ``vectors(vec_id, embedding)``.

    Components are scaled by 256 and rounded down. The first centroids are the vectors whose ids have the smallest hashes.
    In each round every vector joins the nearest centroid, of equally near ones that with the smallest number, and each centroid
    that has vectors moves to their mean, rounded down. ``distance`` is squared; the inertias are its sums over the
    cluster and over all. Vectors of another length, null ones and those with a null or non-finite component
    take no part. Repeated rows count as often as they come. Rows with a null id are clustered but never a first centroid.
    Fewer different vectors than ``clusters`` leave some clusters empty or give fewer. No rows give no rows; further columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where((F.size("vector") == components) & usable)
    packed = saved(rows.mapInPandas(_scaled, "vec_id long, packed binary"), "cluster-vectors")
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = packed.where("vec_id is not null").orderBy(by_hash, "packed").limit(clusters).collect()
    centroids = np.frombuffer(b"".join(row["packed"] for row in first), np.int32).reshape(-1, components).astype(np.int64)
    form = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{form}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        sums = packed.mapInPandas(_sums(centroids), "cluster int, component int, total long, vectors long")
        centroids = centroids.copy()
        for row in sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors")).collect():
            centroids[row["cluster"], row["component"]] = row["total"] // row["vectors"]
    assigned = saved(packed.mapInPandas(_assign(centroids), form), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = [(number, own, sum(inertia.values()), names[number]) for number, own in inertia.items()]
    # A row per cluster.
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
