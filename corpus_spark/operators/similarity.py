"""The most similar of many word-count vectors, by blocks of a sparse matrix product.

Joining works and authors on their shared words would give a row for every work, author and word, and
a common word alone would bring all works and authors together in one task. Here blocks of whole
vectors meet instead, and each meeting is a matrix product. Its columns are taken from the heaviest
word down. What the words still to come can add is bounded by the length of the remaining vectors, so
candidates that can no longer win drop out early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest block of vectors, in non-zero counts and in vectors.
BLOCK_COUNTS = 1_000_000
BLOCK_VECTORS = 1024
# Words multiplied at once.
COLUMNS = 2048


def best_matches(rows: tuple[np.ndarray, ...], others: tuple[np.ndarray, ...], columns: int = COLUMNS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row vector the other with the largest cosine, and that cosine; ties to the first.

    Vectors are given as places, terms and counts. A row that shares no term with any is left out.
    """
    (at, terms, n), (other_at, other_terms, m) = rows, others
    lengths, other_lengths = np.bincount(at, n * n), np.bincount(other_at, m * m)
    shared = np.intersect1d(terms, other_terms)
    if not len(shared):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def known(at: np.ndarray, terms: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The counts of shared terms, with the terms' places among those."""
        place = np.minimum(np.searchsorted(shared, terms), len(shared) - 1).astype(np.int32)
        found = shared[place] == terms
        return at[found], place[found], n[found]

    at, place, n = known(at, terms, n)
    other_at, other_place, m = known(other_at, other_terms, m)
    del terms, other_terms
    weight = np.bincount(place, n * n / lengths[at], len(shared)) * np.bincount(other_place, m * m / other_lengths[other_at], len(shared))
    rank = np.empty(len(shared), np.int32)
    rank[np.argsort(-weight, kind="stable")] = np.arange(len(shared))
    place, other_place = rank[place], rank[other_place]
    rest, other_rest = np.bincount(at, n * n, len(lengths)), np.bincount(other_at, m * m, len(other_lengths))
    product, alive = np.zeros((len(lengths), len(other_lengths))), np.arange(len(other_lengths))
    scale = np.sqrt(lengths[:, None] * other_lengths)
    for start in range(0, len(shared), columns):
        left, right = np.zeros((len(lengths), columns)), np.zeros((len(other_lengths), columns))
        now, other_now = (place >= start) & (place < start + columns), (other_place >= start) & (other_place < start + columns)
        left[at[now], place[now] - start] = n[now]
        right[other_at[other_now], other_place[other_now] - start] = m[other_now]
        product[:, alive] += left @ right[alive].T
        rest, other_rest = rest - (left * left).sum(1), other_rest - (right * right).sum(1)
        cosine = product[:, alive] / scale[:, alive]
        most = cosine + np.sqrt(np.maximum(rest, 0)[:, None] * np.maximum(other_rest[alive], 0)) / scale[:, alive]
        alive = alive[(most >= cosine.max(1, keepdims=True) - 1e-9).any(0)]
    cosine = product[:, alive] / scale[:, alive]
    # Values that differ by rounding alone are tied.
    best = np.round(cosine, 12).argmax(1)
    found = np.flatnonzero(cosine.max(1) > 0)
    return found, alive[best[found]], cosine[found, best[found]]


def most_similar(vectors: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidate with the largest cosine for each vector: ``id, match, similarity``.

    Both tables hold ``id, word, n`` with one row per id and word. Ties go to the smallest candidate.
    A vector that shares no word with any candidate is absent. Words are compared by a 64-bit hash.
    """

    def blocks(df: DataFrame) -> int:
        counts, ids = df.agg(F.count(F.lit(1)), F.approx_count_distinct("id")).first()
        return max(1, -(-counts // BLOCK_COUNTS), -(-ids // BLOCK_VECTORS))

    def dealt(df: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        row = df.select("id", F.xxhash64("word").alias("term"), F.col("n").cast("double").alias("n"), F.expr(f"cast(pmod(xxhash64(id), {own}) AS int)").alias(names[0]))
        return row.withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def read(table: pa.Table) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        ids, at = np.unique(table["id"].to_numpy(), return_inverse=True)
        return ids, (at.astype(np.int32), table["term"].to_numpy(), table["n"].to_numpy())

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        (ids, rows), (others, columns) = read(left), read(right)
        found = best_matches(rows, columns) if len(ids) and len(others) else ([], [], [])
        place, match, similarity = (np.asarray(x) for x in found)
        return pa.table({"id": ids[place.astype(int)], "match": others[match.astype(int)], "similarity": similarity.astype(float)})

    ours, theirs = blocks(vectors), blocks(candidates)
    left = dealt(vectors, ours, theirs, ("a", "b")).groupBy("a", "b")
    right = dealt(candidates, theirs, ours, ("b", "a")).groupBy("a", "b")
    met = left.cogroup(right).applyInArrow(meet, "id long, match long, similarity double")
    best = met.groupBy("id").agg(F.max(F.struct(F.round("similarity", 12), -F.col("match"), "match", "similarity")).alias("best"))
    return best.select("id", "best.match", "best.similarity")
