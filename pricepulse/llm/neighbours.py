"""Nearest vectors by Euclidean distance, from one vantage-point tree per shard.

Vectors are dealt over shards.  Each shard is made into a tree: a vantage
point, and the other vectors split into those near to it and those far from it,
down to small leaves.  Queries, in large blocks, search every shard.  By the
triangle inequality a half cannot hold a nearer vector when the query is too far
from its shell; a factor above one prunes more than that.

Scale notes.  Where vectors have no clusters, little can be pruned and the work
is queries times vectors.  So all queries that reach a leaf are compared with it
in one product of matrices, and shards grow with the data once there are enough
of them for all tasks, because every shard takes a copy of the queries.  A tree
is searched by the task that makes it, so vectors are shuffled only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

SHARD_VECTORS = 4096
"""Vectors of a shard while there are fewer than ``ENOUGH_SHARDS``."""
ENOUGH_SHARDS = 64
SHARD_VALUES = 1 << 23
"""Most vector components of a shard, on average (131,072 vectors of 64)."""
BLOCK_QUERIES = 16384
"""Queries that search a tree together."""
BATCH_VALUES = 1 << 24
"""Most query components that a task takes, on average; with more queries, each shard goes to several tasks."""
LEAF_VECTORS = 1024
TILE_QUERIES = 1024
"""Queries that are compared with a leaf at once, so that the product stays in the processor's cache."""
EXACT_PAIRS = 1 << 16
PRUNING = 1.1
"""Pruning factor; 1 restores exact search.  At 1.1 a neighbour is lost only if
it is within a tenth of the worst found distance and beyond the pruned shell."""

def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, every component present and finite."""
    # Null if a component is null, true if one is not a number; no function per component, which would take most of the time.
    odd = F.array_contains(vector, F.lit(float("nan")))
    low, high = F.array_min(vector), F.array_max(vector)
    finite = (low > float("-inf")) & (high < float("inf"))
    return F.coalesce(~odd & finite & ((low != 0) | (high != 0)), F.lit(False))


def _tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the vectors in the tree, and per vantage point the shells of its halves.

    A node is a range of the order: its first vector is the vantage point, the
    nearer half of the others follows, then the farther half.
    """
    order = np.arange(len(vectors))
    near, far = np.zeros(len(vectors)), np.zeros(len(vectors))
    ranges = [(0, len(vectors))]
    while ranges:
        low, high = ranges.pop()
        if high - low <= LEAF_VECTORS:
            continue
        rest = order[low + 1:high]
        distance = np.linalg.norm(vectors[rest] - vectors[order[low]], axis=1)
        by_distance = np.argsort(distance, kind="stable")
        order[low + 1:high] = rest[by_distance]
        middle = (low + 1 + high) // 2
        near[low], far[low] = distance[by_distance[middle - low - 2]], distance[by_distance[middle - low - 1]]
        ranges += [(low + 1, middle), (middle, high)]
    return order, near, far


class _Search:
    """The best ``count`` vectors of one shard for each query of a block.

    Every query first searches the leaf that it falls into, which gives it a
    distance to beat, and then all leaves that may hold a nearer vector.
    """

    def __init__(self, shard: dict, queries: np.ndarray, query_ids: np.ndarray, count: int, pruning: float):
        self.vectors, self.ids, self.near, self.far = shard["vectors"], shard["ids"], shard["near"], shard["far"]
        self.queries, self.query_ids, self.pruning = queries.astype(np.float64), query_ids, pruning
        self.best = np.full((len(queries), count), np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)
        self._prepare_products()
        self.home = np.full(len(queries), -1)
        everyone = np.arange(len(queries))
        self._enter(0, len(self.vectors), everyone)
        self._visit(0, len(self.vectors), everyone)

    def _prepare_products(self) -> None:
        """Matrices whose product is the squared distance less the query's own square, and its largest error."""
        centre = self.vectors.mean(axis=0, dtype=np.float64)
        queries, vectors = self.queries - centre, self.vectors - centre
        largest = max(np.abs(queries).max(), np.abs(vectors).max())
        # Single precision is twice as fast, but has no room for squares of very large or small numbers.
        kind = np.float32 if 1e-12 < largest < 1e12 else np.float64
        squares = (vectors ** 2).sum(axis=1)
        self.own = (queries ** 2).sum(axis=1)
        self.slack = 2 * (vectors.shape[1] + 8) * np.finfo(kind).eps * (self.own + squares.max())
        self.left = np.column_stack([-2 * queries, np.ones(len(queries))]).astype(kind)
        self.right = np.column_stack([vectors, squares]).astype(kind)

    def _distance(self, asking: np.ndarray, vantage: int) -> np.ndarray:
        apart = self.queries[asking] - self.vectors[vantage]
        return np.sqrt(np.einsum("ij,ij->i", apart, apart))

    def _enter(self, low: int, high: int, asking: np.ndarray) -> None:
        """Search only the leaf that each query falls into."""
        if not len(asking):
            return
        if high - low <= LEAF_VECTORS:
            self.home[asking] = low
            self._compare(low, high, asking)
            return
        middle = (low + 1 + high) // 2
        distance = self._distance(asking, low)
        inside = distance - self.near[low] < self.far[low] - distance
        self._enter(low + 1, middle, asking[inside])
        self._enter(middle, high, asking[~inside])

    def _visit(self, low: int, high: int, asking: np.ndarray) -> None:
        """Search all other leaves that may hold a nearer vector."""
        if not len(asking):
            return
        if high - low <= LEAF_VECTORS:
            self._compare(low, high, asking[self.home[asking] != low])
            return
        self._compare(low, low + 1, asking)
        middle = (low + 1 + high) // 2
        distance = self._distance(asking, low)
        for first, end, gap in ((low + 1, middle, distance - self.near[low]), (middle, high, self.far[low] - distance)):
            self._visit(first, end, asking[gap * self.pruning <= self.best[asking, -1]])

    def _compare(self, low: int, high: int, asking: np.ndarray) -> None:
        """Measure a range in double precision; fast products only rule out what is clearly farther."""
        for start in range(0, len(asking), TILE_QUERIES):
            self._compare_tile(low, high, asking[start:start + TILE_QUERIES])

    def _compare_tile(self, low: int, high: int, asking: np.ndarray) -> None:
        count = self.best.shape[1]
        rough = self.left[asking] @ self.right[low:high].T
        limit = self.best[asking, -1] ** 2 - self.own[asking]
        if high - low > count and np.isinf(limit).any():
            rough[self.query_ids[asking][:, None] == self.ids[low:high]] = np.inf
            limit = np.minimum(limit, np.partition(rough, count - 1, axis=1)[:, count - 1])
        close = np.flatnonzero(rough <= (limit + self.slack[asking]).astype(rough.dtype)[:, None])
        row, column = np.divmod(close, high - low)
        column += low
        other = self.query_ids[asking[row]] != self.ids[column]
        row, column = row[other], column[other]
        if not len(row):
            return
        exact = np.concatenate([
            np.sqrt(((self.queries[asking[row[i:i + EXACT_PAIRS]]] - self.vectors[column[i:i + EXACT_PAIRS]]) ** 2).sum(axis=1))
            for i in range(0, len(row), EXACT_PAIRS)])
        some = np.unique(row)
        owner = np.concatenate([row, np.repeat(some, count)])
        distance = np.concatenate([exact, self.best[asking[some]].ravel()])
        found = np.concatenate([self.ids[column], self.found[asking[some]].ravel()])
        order = np.lexsort((found, distance, owner))
        first = np.searchsorted(owner[order], some)
        kept = order[first[:, None] + np.arange(count)]
        self.best[asking[some]], self.found[asking[some]] = distance[kept], found[kept]


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of rows with vectors of one length."""
    ids = table["id"].to_numpy()
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, values.reshape(len(ids), -1).astype(np.float64)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 10, pruning: float = PRUNING,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest of ``vectors`` to each of ``queries``: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id; a row is never its own neighbour.  Vectors that are null, all
    zero or hold null or non-finite components take no part, and vectors are
    compared only with those of the same length.  Each shard keeps its best
    rows for a query, so no query gathers more than ``count`` rows per shard.
    """
    def own(rows: DataFrame) -> DataFrame:
        vector, kind = F.col(vector_column), rows.schema[vector_column].dataType
        wanted = vector if kind == ArrayType(FloatType(), kind.containsNull) else vector.cast("array<double>")
        return rows.where(F.col(id_column).cast("long").isNotNull() & usable(vector)).select(
            F.col(id_column).cast("long").alias("id"), wanted.alias("vector"), F.size(vector).alias("width"))

    def size(rows: DataFrame) -> tuple[int, int]:
        return rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("width"), F.lit(0))).first()

    def copies(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def dealt(number: int):
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    rows, asked = own(vectors), own(queries)
    number, values = size(rows)
    shards = max(min(number // SHARD_VECTORS, ENOUGH_SHARDS), values // SHARD_VALUES) + 1
    batches = size(asked)[1] // BATCH_VALUES + 1

    def search(shard: pa.Table, asking: pa.Table) -> pa.Table:
        query_ids, vectors_found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if shard.num_rows and asking.num_rows:
            ids, points = _arrays(shard)
            order, near, far = _tree(points)
            tree = {"ids": ids[order], "vectors": points[order], "near": near, "far": far}
            for start in range(0, asking.num_rows, BLOCK_QUERIES):
                own_ids, block = _arrays(asking.slice(start, BLOCK_QUERIES))
                found = _Search(tree, block, own_ids, count, pruning)
                real = np.isfinite(found.best)
                query_ids.append(np.repeat(own_ids, real.sum(axis=1)))
                vectors_found.append(found.found[real])
                scores.append(found.best[real])
        return pa.table({"query_id": np.concatenate(query_ids), "vec_id": np.concatenate(vectors_found),
                         "score": np.concatenate(scores)})

    keys = ["part", "batch", "width"]
    found = (rows.withColumn("part", dealt(shards)).withColumn("batch", copies(batches)).groupBy(*keys)
             .cogroup(asked.withColumn("batch", dealt(batches)).withColumn("part", copies(shards)).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
