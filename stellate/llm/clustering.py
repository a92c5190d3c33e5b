"""Cluster vectors around centroids with an exact search that skips most distances.

Components are whole numbers, so that distances, ties and centroids are exact
and do not depend on how rows are spread over tasks.

For a vector x and a centroid c with d components, let S be the sum of the
components and D the length of what is left after taking the mean out, times
the root of d.  Then ``d * |x - c|^2 >= (Sx - Sc)^2 + (Dx - Dc)^2``.  Centroids
are kept sorted by S.  The search starts at the vector's own S and goes outward:
once the first square alone exceeds the best distance, no centroid further out
can be nearer; where both squares together exceed it, this one cannot.  Only for
the others is the distance computed.

At scale: each round is one scan.  Tasks add up their vectors per centroid, and
only those sums are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.storage import stored
from stellate.sources import read_source

BLOCK_COMPONENTS = 1 << 21
ROUNDING = 1e-9  # room for rounding in the bounds, so that no nearest centroid is skipped


class Centroids:
    """Centroids (rows of whole numbers) for exact nearest-centroid search."""

    def __init__(self, centres: np.ndarray):
        self.number = np.argsort(centres.sum(axis=1), kind="stable")
        self.centres = centres[self.number]
        sums, self.spread = self.shape_of(self.centres)
        self.edges = np.concatenate([[-np.inf], sums, [np.inf]])

    @staticmethod
    def shape_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """S and D of each row."""
        sums = vectors.sum(axis=1).astype(float)
        centred = vectors - sums[:, None] / vectors.shape[1]
        return sums, np.sqrt(vectors.shape[1] * np.einsum("ij,ij->i", centred, centred))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest centroid of each row; of equally near ones the smaller number."""
        dims = vectors.shape[1]
        sums, spread = self.shape_of(vectors)
        right = np.searchsorted(self.edges[1:-1], sums)
        left = right - 1
        best, owner = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(self.number))
        todo = np.arange(len(vectors))
        while len(todo):
            below, above = sums[todo] - self.edges[left[todo] + 1], self.edges[right[todo] + 1] - sums[todo]
            gap, downward = np.minimum(below, above), below <= above
            open_ = gap ** 2 * (1 - ROUNDING) <= dims * best[todo].astype(float)
            todo, gap, downward = todo[open_], gap[open_], downward[open_]
            at = np.where(downward, left[todo], right[todo])
            left[todo] -= downward
            right[todo] += ~downward
            apart = np.maximum(np.abs(spread[todo] - self.spread[at]) - ROUNDING * (spread[todo] + self.spread[at]), 0)
            near = (gap ** 2 + apart ** 2) * (1 - ROUNDING) <= dims * best[todo].astype(float)
            row, at = todo[near], at[near]
            distance = ((vectors[row] - self.centres[at]) ** 2).sum(axis=1)
            better = (distance < best[row]) | (distance == best[row]) & (self.number[at] < owner[row])
            best[row[better]], owner[row[better]] = distance[better], self.number[at[better]]
        return owner, best


def whole_vectors(vectors: DataFrame, column: str, dims: int, scale: float) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Leaves out vectors that are null, have another number of components, or have a null or non-finite one.
    """
    usable = (F.size(column) == dims) & F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def vector_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors (rows of a matrix) of (vec_id, vector) batches."""
    for batch in batches:
        if batch.num_rows:
            matrix = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            # Twice this and squared, as many of them as there are components still fit 64 bits.
            if np.abs(matrix).max(initial=0) >= 2 ** 30 / matrix.shape[1] ** 0.5:
                raise ValueError("vector components are too large for exact distances; use a smaller scale")
            step = BLOCK_COMPONENTS // max(matrix.shape[1], 1) + 1
            for low in range(0, len(matrix), step):
                yield batch.column(0).slice(low, step), matrix[low:low + step]


def first_centres(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``; rows with one id are told apart by their components."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    return np.array([r["vector"] for r in vectors.orderBy(drawn, "vector").limit(clusters).collect()], np.int64)


def moved_centres(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors; those without any stay."""
    sent = vectors.sparkSession.sparkContext.broadcast(Centroids(centres))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for _, block in vector_blocks(batches):
            owner, _ = sent.value.nearest(block)
            counts += np.bincount(owner, minlength=len(centres))
            np.add.at(sums, owner, block)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "members", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster long, members long, sums array<long>")
    totals = parts.select("cluster", "members", F.posexplode("sums").alias("place", "total")).groupBy("cluster", "place") \
        .agg(F.sum("members").alias("members"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    moved = centres.copy()
    for r in totals:
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["members"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 1) -> DataFrame:
    """Cluster all ``vectors`` (vec_id, vector of whole numbers, all of one length) in ``rounds`` rounds.

    Returns one row per input row: vec_id, cluster (the nearest centroid after
    the last round), distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all rows) and centroid_sha256 (of the
    centroid's components as text, joined by commas).

    Rows with one id are separate vectors; a null id is an id like any other.
    With fewer vectors than ``clusters`` each starts its own; without vectors
    the result is empty.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "vector")
    centres = first_centres(vectors, clusters, seed)
    for _ in range(rounds if len(centres) else 0):
        centres = moved_centres(vectors, centres)
    sent = spark.sparkContext.broadcast(Centroids(centres) if len(centres) else None)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in vector_blocks(batches):
            owner, distance = sent.value.nearest(block)
            yield pa.RecordBatch.from_arrays([ids, pa.array(owner, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clustered-vectors")
    inertia = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    about = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for c, total in inertia.items()]
    # One row per cluster, so its size is that of the parameter.
    clusters_frame = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters_frame), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Put every usable 64-component embedding into one of 16 clusters."""
    vectors = whole_vectors(read_source(spark, root, "embeddings"), "embedding", 64, 64)
    return cluster_vectors(vectors, clusters=16, rounds=3)
