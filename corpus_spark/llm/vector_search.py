"""Nearest vectors by inner product, with candidates given up early.

Vectors are grouped into lists around centroids, and a query looks into the lists nearest to it.
There it compares a few rotated dimensions at a time. After a random rotation, the distance over
the first dimensions estimates the whole distance, and a candidate is given up as soon as a test
shows that it can hardly be among the best any more.

The largest inner product becomes the smallest distance by one more dimension, which brings all
vectors to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_spark.session import bounded_broadcast

TRAINING_ROWS = 20_000
MOST_LISTS = 1024
# Share of the true neighbours, within the training sample, that the probed lists must hold.
TARGET_RECALL = 0.98
COLUMN_ENDS = (8, 16, 32)
# Width of the test, in standard errors: larger gives up fewer candidates.
CAUTION = 2.1
BLOCK_ROWS = 4096


def usable(vector: str, dimensions: int) -> Column:
    """Vectors of the right length without null or non-finite parts that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products in double precision; equal rows get equal values wherever they are."""
    return (rows * query).sum(1)


@dataclass(frozen=True)
class VectorIndex:
    """Centroids of the lists, how many of them to probe, and the rotation."""

    rotation: np.ndarray
    radius: float
    centroids: np.ndarray
    probes: int

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Vectors brought to the length ``radius`` by one more dimension, and rotated."""
        more = np.sqrt(np.maximum(0, self.radius**2 - (rows * rows).sum(1)))
        return np.column_stack((rows, more)) @ self.rotation

    def turned(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack((queries, np.zeros(len(queries)))) @ self.rotation

    def order(self, points: np.ndarray) -> np.ndarray:
        """Lists from the nearest to the farthest centroid."""
        return np.argsort((self.centroids**2).sum(1) - 2 * points @ self.centroids.T, axis=1, kind="stable")


def _centroids(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centers = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = ((centers**2).sum(1) - 2 * points @ centers.T).argmin(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=k)
        centers = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
    return centers


def fit_index(vectors: DataFrame, neighbours: int, seed: int = 11) -> VectorIndex | None:
    """Fit on at most ``TRAINING_ROWS`` usable vectors; none if there are no vectors.

    The number of lists to probe is the smallest for which sampled queries find ``TARGET_RECALL``
    of their true neighbours within the sample.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, radius = vectors.agg(F.count("*"), F.max(F.sqrt(squares))).first()
    if not count:
        return None
    table = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).toArrow().combine_chunks()
    sample = _rows(table["embedding"].combine_chunks())
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))
    index = VectorIndex(rotation, float(radius) * (1 + 1e-9), np.zeros((1, len(rotation))), 1)
    points = index.lifted(sample)
    lists = max(1, min(MOST_LISTS, int(count**0.5), len(sample) // 16))
    centroids = _centroids(points, lists, rng)
    index = VectorIndex(rotation, index.radius, centroids, lists)
    home = index.order(points)[:, 0]
    tried = rng.permutation(len(sample))[:500]
    scores = sample[tried] @ sample.T
    scores[np.arange(len(tried)), tried] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(neighbours, max(1, len(sample) - 1))]
    place = np.argsort(index.order(index.turned(sample[tried])), axis=1)  # of each list, for each query
    needed = np.sort(np.take_along_axis(place, home[near], 1).reshape(-1))
    probes = int(needed[int(np.ceil(TARGET_RECALL * len(needed))) - 1]) + 1
    return VectorIndex(rotation, index.radius, centroids, probes)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def scan(index: VectorIndex, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The best ``k`` rows for each query, found by column blocks.

    After each block the ``k`` nearest rows so far are compared in full. The worst of them sets
    the limit at which the others are given up.
    """
    points, turned = index.lifted(rows), index.turned(queries)
    width = points.shape[1]
    ends = [*(e for e in COLUMN_ENDS if e < width), width]
    blocks = [np.ascontiguousarray(points[:, a:b]) for a, b in zip([0, *ends], ends, strict=False)]
    lengths = (queries * queries).sum(1)
    for n, query_id in enumerate(query_ids):
        alive, partial, start, floor = np.flatnonzero(ids != query_id), 0.0, 0, -np.inf
        for block, end in zip(blocks, ends, strict=True):
            if len(alive) <= k:
                break
            gap = (block if len(alive) == len(block) else block[alive]) - turned[n, start:end]
            partial = np.einsum("ij,ij->i", gap, gap) + partial
            near = np.argpartition(partial, k - 1)[:k]
            floor = max(floor, inner_products(rows[alive[near]], queries[n]).min())
            limit = max(0.0, lengths[n] + index.radius**2 - 2 * floor) * (1 + 1e-9)
            slack = (1 + CAUTION / np.sqrt(end)) ** 2 if end < width else 1 + 1e-6
            keep = partial <= max(limit * slack * end / width, partial[near].max())
            alive, partial, start = alive[keep], partial[keep], end
        if len(alive):
            scores = inner_products(rows[alive], queries[n])
            top = best(ids[alive], scores, k)
            yield query_id, ids[alive[top]], scores[top]


FOUND = "query_id long, vec_id long, score double"


def _found(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    queries = np.repeat(np.array([q for q, _, _ in rows], np.int64), [len(i) for _, i, _ in rows])
    ids = np.concatenate([i for _, i, _ in rows]) if rows else np.zeros(0, np.int64)
    scores = np.concatenate([s for _, _, s in rows]) if rows else np.zeros(0)
    return pa.table({"query_id": queries, "vec_id": ids, "score": scores})


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """The nearest other vectors of every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows without an id, and vectors that are null,
    zero, hold null or non-finite parts, or do not have the usual length, take no part. Ties go to
    the smaller id. Lists are split into blocks of vectors and of queries, so a list that holds a
    large share of all vectors is searched by many tasks.
    """
    vectors = vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    usual = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vectors = vectors.where(usable("embedding", usual["n"] if usual else 0))
    index = fit_index(vectors, neighbours)
    if index is None:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = index.order(index.lifted(_rows(batch.column("embedding"))))[:, 0] if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home.astype(np.int32))], names=["vec_id", "embedding", "list"])

    listed = vectors.mapInArrow(assign, "vec_id long, embedding array<float>, list int")
    held = np.zeros(len(index.centroids), np.int64)
    for row in listed.groupBy("list").count().collect():  # a row per list
        held[row["list"]] = row["count"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lists to probe: the nearest ones, and more until they hold enough vectors."""
        for batch in batches:
            lists = index.order(index.turned(_rows(batch.column("embedding")))).astype(np.int32) if len(batch) else np.zeros((0, len(held)), np.int32)
            short = np.cumsum(held[lists], axis=1) <= neighbours  # the query itself may be among them
            probes = np.minimum(np.maximum(index.probes, short.sum(1) + 1), len(held))
            ends = pa.array(np.concatenate(([0], np.cumsum(probes))).astype(np.int32))
            chosen = lists[np.arange(len(held)) < probes[:, None]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(chosen))], names=["query_id", "embedding", "lists"])

    asked = vectors.where(is_query).mapInArrow(choose, "query_id long, embedding array<float>, lists array<int>")
    probing = asked.select("query_id", "embedding", F.explode("lists").alias("list"))
    parts = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    sizes = listed.groupBy("list").agg(parts.alias("v_parts")).join(probing.groupBy("list").agg(parts.alias("q_parts")), "list")
    sizes = bounded_broadcast(sizes)  # a row per list
    listed = listed.join(sizes, "list").select("vec_id", "embedding", "list", F.expr("pmod(hash(vec_id), v_parts)").alias("v"), F.explode(F.expr("sequence(0, q_parts - 1)")).alias("q"))
    probing = probing.join(sizes, "list").select("query_id", "embedding", "list", F.explode(F.expr("sequence(0, v_parts - 1)")).alias("v"), F.expr("pmod(hash(query_id), q_parts)").alias("q"))

    def search(held: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(held) or not len(queries):
            return _found([])
        held, queries = held.combine_chunks(), queries.combine_chunks()
        rows, asked_ = (_rows(t["embedding"].combine_chunks()) for t in (held, queries))
        return _found(list(scan(index, held["vec_id"].to_numpy(), rows, queries["query_id"].to_numpy(), asked_, neighbours)))

    met = listed.groupBy("list", "v", "q").cogroup(probing.groupBy("list", "v", "q")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
