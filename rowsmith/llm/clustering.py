"""k-means over integer vectors, exact in every round, with distance bounds that spare most comparisons.

For each vector the last full comparison is kept: its round, the centroid found, and the
distances to that one and to the next best. All centroids since then are kept too. By now
a centroid is as far from where it stood as the norm of its total displacement, which is
at most the sum of its moves, and often far less. If the stored distances, loosened by
that, still tell the two apart, the vector stays; otherwise it is compared with every
centroid again. Distances are exact integers, so bounds never change a result.

Vectors lie in blocks in a checkpoint; each block's comparisons are a small file beside
it. A repeated task may find a newer or older file than its first run did: what it holds is
true of the round that it names, so the result is the same. Only centroids and their
members' sums pass through the driver.

Null vectors, and those with another length or a component that is null or not finite, take
no part. Ties go to the centroid with the smaller number. Repeated rows are vectors of
their own. With fewer vectors than clusters, each is a centroid; without any, there is no row.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.stored_arrays import new_folder, save
from rowsmith.session import checkpoint, ship_library
from rowsmith.sources.tables import read_table

CLUSTERS, ROUNDS = 40, 5
DIMENSIONS, SCALE, SEED = 64, 256, 2
#: Beyond it, squared distances would no longer fit a BIGINT.
LARGEST = 1 << 27
_COMPARED = np.dtype([("round", "<i4"), ("cluster", "<i4"), ("own", "<f8"), ("next", "<f8")])
#: Share of a distance that rounding may take from a bound.
_ROUNDING = 1e-9


def usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has the right length and only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, finite), F.lit(False))


def integer_vectors(batch: pa.Array, scale: int = SCALE) -> np.ndarray:
    """Rows of floor(scale * component)."""
    values = np.floor(batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a scaled component is beyond {LARGEST}; its distances would not fit a BIGINT")
    return values.astype("<i4").reshape(len(batch), len(values) // max(len(batch), 1))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors (rows) to all centroids (columns)."""
    largest = max(int(np.abs(vectors).max()), int(np.abs(centroids).max()))
    kind = np.float64 if 4 * vectors.shape[1] * largest**2 < 2**53 else np.int64  # whole numbers either way
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def compare(vectors: np.ndarray, known: np.ndarray | None, history: list[np.ndarray]) -> np.ndarray:
    """The nearest of the newest centroids for each vector, from what is ``known`` of earlier rounds where that suffices."""
    now, centroids = len(history) - 1, history[-1]
    if known is None:
        known, unsure = np.zeros(len(vectors), _COMPARED), np.ones(len(vectors), bool)
    else:
        moved = np.array([np.sqrt(((centroids - then).astype(np.float64) ** 2).sum(axis=1)) for then in history])
        most = np.sort(moved, axis=1)[:, -2:]
        own = moved[known["round"], known["cluster"]]
        others = np.where(own == most[known["round"], -1], most[known["round"], 0], most[known["round"], -1])
        nearest, next_best = known["own"] + own, known["next"] - others
        unsure = ~(nearest * (1 + _ROUNDING) + _ROUNDING < next_best * (1 - _ROUNDING))
        known = known.copy()
    if unsure.any():
        squares = squared_distances(vectors[unsure], centroids)
        cluster, rows = squares.argmin(axis=1), np.arange(len(squares))
        own = np.sqrt(squares[rows, cluster])
        squares[rows, cluster] = np.iinfo(np.int64).max
        new = np.zeros(len(rows), _COMPARED)
        new["round"], new["cluster"], new["own"], new["next"] = now, cluster, own, np.sqrt(squares.min(axis=1))
        known[unsure] = new
    return known


def pack_blocks(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Integer vectors in blocks of one row each: block, ids, vectors."""
    id_type = vectors.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays([ids, pa.array([integer_vectors(batch.column(1), scale).tobytes()], pa.binary())], ["ids", "vectors"])

    packed = vectors.select(id_col, vector_col).mapInArrow(pack, f"ids array<{id_type}>, vectors binary")
    return checkpoint(packed.select(F.monotonically_increasing_id().alias("block"), "ids", "vectors"))


def nearest(batches: Iterator[pa.RecordBatch], folder: str, history: list[np.ndarray]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, vectors and clusters of each block; ``folder`` keeps what was compared."""
    for batch in batches:
        for block, ids, packed in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            vectors = np.frombuffer(packed.as_py(), "<i4").reshape(len(ids.values), -1).astype(np.int64)
            path = os.path.join(folder, f"compared-{block}.npy")
            known = compare(vectors, np.load(path) if os.path.exists(path) else None, history)
            save(folder, "compared", block, known)
            yield ids.values, vectors, known["cluster"]


def member_sums(blocks: DataFrame, folder: str, history: list[np.ndarray]) -> DataFrame:
    """(cluster, component, total) over the members of each cluster; component -1 counts them."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, d = history[-1].shape
        totals = np.zeros((k, d + 1), np.int64)
        for _, vectors, cluster in nearest(batches, folder, history):
            members = (cluster == np.arange(k)[:, None]).astype(np.float64)
            totals[:, 1:] += (members @ vectors).astype(np.int64)
            totals[:, 0] += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_pydict({"cluster": np.repeat(np.arange(k, dtype=np.int32), d + 1), "component": np.tile(np.arange(-1, d, dtype=np.int32), k), "total": totals.ravel()})

    found = blocks.mapInArrow(task, "cluster int, component int, total bigint")
    return found.groupBy("cluster", "component").agg(F.sum("total").alias("total"))


def members(blocks: DataFrame, folder: str, history: list[np.ndarray], id_col: str) -> DataFrame:
    """(id, cluster, squared distance) of every vector."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, cluster in nearest(batches, folder, history):
            squares = ((vectors - history[-1][cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(squares)], [id_col, "cluster", "distance"])

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(task, f"`{id_col}` {id_type}, cluster int, distance bigint")


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every usable vector, and the centroids. The first centroids are the vectors whose
    ids, hashed with ``seed``, come first; an empty cluster keeps its centroid."""
    ship_library(vectors.sparkSession)
    vectors = vectors.select(id_col, vector_col).where(usable(F.col(vector_col), dimensions))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    first = vectors.orderBy(place.asc_nulls_last(), vector_col).limit(clusters).select(vector_col).collect()
    start = integer_vectors(pa.array([r[0] for r in first], pa.list_(pa.float64())), scale).astype(np.int64)
    blocks, history = pack_blocks(vectors, id_col, vector_col, scale), [start]
    folder = new_folder(vectors.sparkSession, "clusters")
    for _ in range(rounds if first else 0):
        totals = np.zeros((len(start), dimensions + 1), np.int64)
        for row in member_sums(blocks, folder, history).collect():  # clusters x (dimensions + 1) rows
            totals[row["cluster"], row["component"] + 1] = row["total"]
        count = totals[:, :1]
        history.append(np.where(count > 0, totals[:, 1:] // np.maximum(count, 1), history[-1]))
    return members(blocks, folder, history, id_col), history[-1]


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every vector in table ``embeddings``, with the inertia and a fingerprint of its cluster."""
    found, centroids = cluster_vectors(read_table(spark, base, "embeddings"))
    found = checkpoint(found)
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    told = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(k, total, sum(inertia.values()), told[k]) for k, total in inertia.items()]
    per_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
