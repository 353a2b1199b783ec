"""Exact top-k search by inner product.

Vectors are rotated so that most of their length lies in the first coordinates
(the right singular vectors of the whole table), and each stored file holds its
vectors by descending length. A query skips a slice of vectors if its length
times the longest of them falls below its k-th best score. Otherwise, the inner product over
the first coordinates plus the product of the lengths of the rest bounds the
score from above (Cauchy-Schwarz), and only pairs whose bound reaches the k-th
best score are computed in full. The longest vectors of all give every task a
k-th best score to start from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored


def _quantized(vectors: DataFrame, scale: int, key: str, vector: str) -> DataFrame:
    """Rows that take part, as (id, v, length, asked) with v = floor(scale * x)."""
    values = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(usable)
    return (rows.select(F.col(key).cast("long").alias("id"), values.alias("v"), "asked")
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _rotation(rows: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, from the summed products of their coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = _matrix(batch.column(0), width).astype(np.float64)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["at", "x"])

    sums = rows.select("v").mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()
    products = np.zeros(width * width)
    products[[r["at"] for r in sums]] = [r.x for r in sums]
    return np.linalg.eigh(products.reshape(width, width))[1][:, ::-1]


class _Queries:
    """A block of queries with the best scores found so far."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, rotation: np.ndarray, k: int, head: int):
        self.ids, self.values, self.rotation, self.k, self.head = ids, values, rotation, k, head
        self.turned = values @ rotation
        self.length = np.linalg.norm(self.turned, axis=1)
        self.rest = np.linalg.norm(self.turned[:, head:], axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.clear()

    def clear(self) -> None:
        self.query, self.found, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def scan(self, ids: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> None:
        """Takes in vectors in any order; fewer queries need them where their lengths are alike."""
        longest = lengths.max(initial=0)
        slack = 1e-9 * self.length * longest + 1e-6  # rounding of the bounds
        live = np.flatnonzero(self.length * longest + slack >= self.least)
        if not len(live):
            return
        turned = values @ self.rotation
        rest = np.linalg.norm(turned[:, self.head:], axis=1)
        bound = self.turned[live, :self.head] @ turned[:, :self.head].T + self.rest[live, None] * rest
        q, c = np.nonzero(bound >= (self.least - slack)[live, None])
        q = live[q]
        keep = self.ids[q] != ids[c]
        q, c = q[keep], c[keep]
        for a in range(0, len(q), 1 << 16):
            self._add(q[a:a + (1 << 16)], ids, c[a:a + (1 << 16)], values)

    def _add(self, q: np.ndarray, ids: np.ndarray, c: np.ndarray, values: np.ndarray) -> None:
        score = np.einsum("ij,ij->i", self.values[q], values[c])
        good = score >= self.least[q]
        query, found, score = (np.concatenate(x) for x in ((self.query, q[good]), (self.found, ids[c[good]]), (self.score, score[good])))
        order = np.lexsort((found, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[place < self.k]
        self.query, self.found, self.score = query[place < self.k], found[order], score[order]
        last = place[place < self.k] == self.k - 1
        self.least[self.query[last]] = np.maximum(self.least[self.query[last]], self.score[last])


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding",
                       query_block: int = 4096, longest: int = 2048) -> DataFrame:
    """The k rows with the highest inner product for each query row: query_id, rank, vec_id, score.

    Components are scaled and rounded down to integers, so scores are exact;
    they must fit in a long. All rows but those with the query's own id are
    candidates. Ties go to the smaller id. Rows with a null id, a null vector or
    a null or non-finite component take no part; a shorter vector counts as
    filled up with zeros. Each repeated row is a candidate and a query of its
    own. Other columns are ignored.

    Queries are broadcast in blocks of ``query_block``, each of which passes
    over the stored vectors; ``longest`` vectors set the first bounds.
    """
    spark = vectors.sparkSession
    marked = vectors.select(key, vector).withColumn("asked", F.coalesce(is_query, F.lit(False)))
    rows = _quantized(marked, scale, key, vector)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(rows.repartition(parts, "id").sortWithinPartitions(F.desc("length")), "vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    kind = "query_id long, vec_id long, score long, row int, block int"
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation = _rotation(rows, width)
    first = rows.orderBy(F.desc("length"), "id").limit(longest).toArrow().combine_chunks()
    first_ids, first_values = np.asarray(first["id"]), _matrix(first["v"].combine_chunks(), width)
    first_lengths = np.asarray(first["length"])
    queries = rows.where("asked").select("id", "v")
    blocks = max(1, -(-queries.count() // query_block))
    found = []
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not mine.num_rows:
            continue
        asked = _Queries(np.asarray(mine["id"]), _matrix(mine["v"].combine_chunks(), width), rotation, k, max(1, width // 4))
        for a in range(0, len(first_ids), 256):
            asked.scan(first_ids[a:a + 256], first_values[a:a + 256], first_lengths[a:a + 256])
        asked.clear()  # tasks find these again; only the bounds stay
        shared = spark.sparkContext.broadcast(asked)
        found.append(stored(rows.select("id", "v", "length").mapInArrow(_scanner(shared, block, width), kind), "scores"))
        shared.unpersist()
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    place = Window.partitionBy("query_id", "block", "row").orderBy(F.desc("score"), "vec_id")
    return result.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _scanner(shared, block: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import copy

        asked = copy.copy(shared.value)
        asked.least = asked.least.copy()
        step = max(64, (1 << 21) // len(asked.ids))
        for batch in batches:
            values = _matrix(batch.column(1), width)
            ids, lengths = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
            for a in range(0, len(ids), step):
                asked.scan(ids[a:a + step], values[a:a + step], lengths[a:a + step])
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked.ids[asked.query]), pa.array(asked.found), pa.array(asked.score),
             pa.array(asked.query.astype(np.int32)), pa.array(np.full(len(asked.query), block, dtype=np.int32))],
            names=["query_id", "vec_id", "score", "row", "block"])

    return run
