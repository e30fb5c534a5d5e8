"""Nearest neighbours by inner product, from collisions in sorted projections.

A block of vectors is projected on random lines, and each line's values are kept in order.
A query looks at the lines on which it lies furthest out, where few unrelated vectors
follow it. On each it opens a window around its own value and widens all windows by the
same factor until enough vectors lie in at least half of them. Those vectors are compared
exactly; each block gives its best, and the best of all blocks remain.

A distance stands for the inner product once each vector has one more component that
brings all to the same norm. Vectors whose norms differ much are indexed apart, as one
very long vector would make all others look alike.

Every vector is indexed, and queries pass by each block in a stream, so a task holds one
block whatever the number of queries. The work grows with queries times blocks.

Null vectors, zero vectors and those with a component that is null or not finite take no
part; only vectors of equal length are compared. A row isn't its own neighbour, but equal
ones are. Ties go to the smaller id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import ship_library
from rowsmith.sources.tables import read_table

NEIGHBOURS = 20
BLOCK_VECTORS = 1 << 14
LINES, USED_LINES, NEEDED_SHARE = 512, 32, 0.5
#: So many vectors are compared exactly at least, in each block.
CANDIDATES = 400
FIRST_WINDOW, GROWTH = 0.8, 1.2
SEED = 20240512
QUERY_EVERY = 20


class Projections:
    """The sorted projections of one block of vectors with similar norms."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.vectors = rows, ids, vectors
        norms = np.sqrt((vectors**2).sum(axis=1))
        unit = vectors / norms.max()
        rest = np.sqrt(np.maximum(1 - (unit**2).sum(axis=1), 0))
        self.lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, LINES))
        values = (np.column_stack([unit, rest]) @ self.lines).astype(np.float32).T
        self.order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def candidates(self, query: np.ndarray, enough: int) -> np.ndarray:
        """Places of at least ``enough`` vectors (or all) that are in many windows around the query."""
        at = (query / np.sqrt((query**2).sum())) @ self.lines[:-1]
        used = np.argpartition(-np.abs(at), USED_LINES)[:USED_LINES].tolist()
        hits, width = np.zeros(len(self.ids), np.uint8), FIRST_WINDOW
        seen = [(int(self.values[i].searchsorted(at[i])),) * 2 for i in used]
        while True:
            for place, (line, (low, high)) in enumerate(zip(used, seen, strict=True)):
                first, end = np.searchsorted(self.values[line], (at[line] - width, at[line] + width)).tolist()
                hits[self.order[line, first:low]] += 1
                hits[self.order[line, high:end]] += 1
                seen[place] = (min(first, low), max(end, high))
            found = np.flatnonzero(hits >= NEEDED_SHARE * USED_LINES)
            if len(found) >= min(enough, len(self.ids)):
                return found
            width *= GROWTH

    def nearest(self, row: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` found, the row itself left out."""
        found = self.candidates(query, max(CANDIDATES, k + 1))
        found = found[self.rows[found] != row]
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def _indexes(rows: list[np.ndarray], ids: list[np.ndarray], vectors: list[np.ndarray]) -> dict[int, list[Projections]]:
    """Indexes over a block by the vectors' length, one for each power of two that norms are near."""
    found, alike = defaultdict(list), defaultdict(list)
    for r, i, v in zip(rows, ids, vectors, strict=True):
        alike[v.shape[1]].append((r, i, v))
    for size, parts in alike.items():
        r, i, v = (np.concatenate(p) for p in zip(*parts, strict=True))
        power = np.round(np.log2(np.sqrt((v**2).sum(axis=1))))
        for p in np.unique(power):
            found[size].append(Projections(r[power == p], i[power == p], v[power == p]))
    return found


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Consecutive rows of one block, kind and vector length: block, is query, rows, ids, vectors."""
    block, query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
    sizes = np.asarray(batch.column(4).value_lengths())
    new = (block[1:] != block[:-1]) | (query[1:] != query[:-1]) | (sizes[1:] != sizes[:-1])
    cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(block)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            vectors = batch.column(4).slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
            yield int(block[a]), bool(query[a]), batch.column(2).to_numpy()[a:b], batch.column(3).to_numpy()[a:b], vectors


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), the neighbour's id and its score, for each stored row where ``is_query`` holds. Ids are BIGINTs."""
    ship_library(vectors.sparkSession)
    part_of_it = lambda v: F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    # Numbered before any filter, so that a row has one number as a query and as a neighbour.
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(part_of_it(F.col("vector")) & F.col("id").isNotNull())
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    indexed = rows.select((F.xxhash64("row") % blocks).alias("block"), F.lit(False).alias("query"), "row", "id", "vector")
    indexed = indexed.withColumn("block", F.abs("block"))
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"), F.lit(True).alias("query"), "row", "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, indexes = None, [], None
        for batch in batches:
            out = []
            for block, query, row, ids, vectors in _runs(batch):
                if block != current:
                    current, waiting, indexes = block, [], None
                if not query:
                    waiting.append((row, ids, vectors))
                    continue
                if indexes is None:
                    indexes, waiting = _indexes(*zip(*waiting, strict=True)) if waiting else {}, []
                for r, i, v in zip(row.tolist(), ids.tolist(), vectors, strict=True):
                    for index in indexes.get(len(v), []):
                        near, scores = index.nearest(r, v, k)
                        out.append((np.full(len(near), r), np.full(len(near), i), near, scores))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["row", "query_id", id_col, "score"])

    # Each block's vectors come before the queries.
    streams = indexed.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "query")
    found = streams.mapInArrow(search, f"row bigint, query_id bigint, `{id_col}` bigint, score double")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one in table ``embeddings``, searched among all."""
    return nearest_neighbours(read_table(spark, base, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
