"""Hard negatives for contrastive training: rows of another label that are nearly as near as positives.

Anchors meet the candidates block by block, and every meeting is searched with Fagin's threshold
algorithm. A block keeps one list of its rows for each dimension, sorted by value. For an anchor the
lists are read from the end that its sign favours; each new row is scored in full, in integers. The
values at the places reached so far bound the score of every row not seen yet, and reading stops once
that bound is strictly below the last place of every result that is looked for.

Large labels and many anchors are split into blocks, so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_spark.session import bounded_broadcast
from corpus_spark.sources.output import write_table

CANDIDATE_ROWS = 8192
ANCHOR_ROWS = 2048
# Places read from every list before the bound is tested for the first time; doubled each time.
FIRST_READ = 32

Search = Callable[[pa.Table, pa.Table], pa.Table]


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, parts``: complete vectors of the usual length in steps of 1/256."""
    complete = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (usual["n"] if usual else 0))
    return rows.select("vec_id", F.col("label").cast("int").alias("label"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("parts"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column as rows of whole numbers."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


class SortedLists:
    """Rows with a list for each dimension, sorted by value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, largest: int):
        # Doubles multiply faster, and are exact while no sum can reach 2^53.
        self.exact = np.float64 if float(np.abs(rows).max(initial=0)) * largest * rows.shape[1] < 2**53 else np.int64
        self.ids, self.labels, self.rows = ids, labels, rows.astype(self.exact)
        self.up = np.argsort(rows, axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.take_along_axis(self.rows.T, self.up, 1)

    def best(self, anchor: np.ndarray, allowed: Callable[[np.ndarray], np.ndarray], windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best ``k`` allowed rows of each window, equal scores by smaller id.

        A window is a pair of the lowest and the highest score that it takes in.
        """
        anchor = anchor.astype(self.exact)
        used = np.flatnonzero(anchor)  # a zero adds nothing, whatever its list holds
        falling = anchor[used] > 0
        n, reached, read = len(self.ids), 0, FIRST_READ
        unseen = np.ones(n, bool)
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            end = min(n, reached + read) if len(used) else n
            lists = np.concatenate((self.up[used[falling], n - end : n - reached].ravel(), self.up[used[~falling], reached:end].ravel()))
            new = np.zeros(n, bool)
            new[lists if len(used) else slice(None)] = True
            new = np.flatnonzero(new & unseen)
            unseen[new] = False
            new = new[allowed(new)]
            places = np.concatenate((places, new))
            scores = np.concatenate((scores, (self.rows[new] @ anchor).astype(np.int64)))
            results = [self._top(places, scores, low, high, k) for low, high in windows]
            if end == n or not unseen.any():
                break
            at = np.where(falling, self.sorted[used, n - end], self.sorted[used, end - 1])
            bound = int(at @ anchor[used])
            if all(bound < (scores[found[-1]] if len(found) == k else low) for found, (low, _) in zip(results, windows, strict=True)):
                break
            reached, read = end, 2 * read
        return [(self.ids[places[found]], scores[found]) for found in results]

    def _top(self, places: np.ndarray, scores: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside) > k:  # only rows that reach the k-th score need sorting
            inside = inside[scores[inside] >= np.partition(scores[inside], len(inside) - k)[len(inside) - k]]
        return inside[np.lexsort((self.ids[places[inside]], -scores[inside]))[:k]]


def _meet(candidates: DataFrame, anchors: DataFrame, keys: Sequence[str], search: Search, schema: str) -> DataFrame:
    """Let every block of candidates meet every block of anchors with the same ``keys``.

    Both tables say how many blocks there are, in ``c_parts`` and ``a_parts``.
    """
    of_row, of_all = "cast(pmod(xxhash64(vec_id), {0}) AS int)", "explode(sequence(0, {0} - 1))"
    held = candidates.withColumn("c", F.expr(of_row.format("c_parts"))).withColumn("a", F.expr(of_all.format("a_parts")))
    asked = anchors.withColumn("c", F.expr(of_all.format("c_parts"))).withColumn("a", F.expr(of_row.format("a_parts")))
    asked = asked.toDF(*asked.columns)  # both tables may come from the same rows
    return held.groupBy(*keys, "c", "a").cogroup(asked.groupBy(*keys, "c", "a")).applyInArrow(search, schema)


def _lists(held: pa.Table, asked: np.ndarray) -> SortedLists:
    return SortedLists(held["vec_id"].to_numpy(), held["label"].to_numpy(), matrix(held["parts"]), int(np.abs(asked).max(initial=0)))


def nearest_positives(rows: DataFrame, is_anchor: Column, positives: int) -> DataFrame:
    """The best other rows with each anchor's label: ``vec_id`` (the anchor), ``positive_id, score``."""
    everything = np.array([[-(2**63), 2**63 - 1]])

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asked):
            anchors = matrix(asked["parts"])
            lists = _lists(held, anchors)
            for anchor_id, anchor in zip(asked["vec_id"].to_pylist(), anchors, strict=True):
                ((ids, scores),) = lists.best(anchor, lambda new, own=anchor_id: lists.ids[new] != own, everything, positives)
                found += [(anchor_id, int(i), int(s)) for i, s in zip(ids, scores, strict=True)]
        columns = zip(*found, strict=True) if found else [[], [], []]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("vec_id", "positive_id", "score"), columns, strict=True)})

    anchors = rows.where(is_anchor)
    held, asked = F.ceil(F.count("*") / CANDIDATE_ROWS).cast("int"), F.ceil(F.count("*") / ANCHOR_ROWS).cast("int")
    parts = rows.groupBy("label").agg(held.alias("c_parts")).join(anchors.groupBy("label").agg(asked.alias("a_parts")), "label")
    parts = bounded_broadcast(parts)  # a row per label
    met = _meet(rows.join(parts, "label"), anchors.join(parts, "label"), ["label"], search, "vec_id long, positive_id long, score long")
    return _best_of(met, ["vec_id"], "positive_id", "score", positives).drop("rank")


def _best_of(found: DataFrame, keys: list[str], row: str, score: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95)
) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored. Scores are inner
    products of the vectors in whole steps of 1/256; equal ones go to the smaller id. The positives
    of an anchor are its nearest other rows of the same label. A hard negative has another label and
    scores between the two ``share`` percentages of the positive's score: near enough to be
    instructive, but not so near that it is probably a positive with a wrong label. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, a label or a complete, finite vector of the usual length take no part.
    Anchors without a positive, and positives without a negative, are absent; so an empty table gives
    an empty result. Repeated rows are rows of their own, but none is a candidate for its own id.
    """
    rows = write_table(usable_rows(vectors), "whole_number_vectors")
    found = write_table(nearest_positives(rows, is_anchor, positives), "positives")
    pairs = found.groupBy("vec_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores"))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asked):
            anchors = matrix(asked["parts"])
            lists = _lists(held, anchors)
            columns = (asked[c].to_pylist() for c in ("vec_id", "label", "positive_ids", "positive_scores"))
            for anchor, anchor_id, label, ids, scores in zip(anchors, *columns, strict=True):
                # Whole scores from low / 100 upwards to high / 100 downwards.
                bounds = [(p, s, -(-share[0] * s // 100), share[1] * s // 100) for p, s in zip(ids, scores, strict=True)]
                bounds = [b for b in bounds if b[2] <= b[3]]
                windows = np.array([b[2:] for b in bounds], np.int64).reshape(-1, 2)
                best = lists.best(anchor, lambda new, own=label: lists.labels[new] != own, windows, negatives) if bounds else []
                for (positive, score, *_), (near, near_scores) in zip(bounds, best, strict=True):
                    found += [(anchor_id, positive, int(i), score, int(s)) for i, s in zip(near, near_scores, strict=True)]
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        columns = zip(*found, strict=True) if found else [[]] * 5
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns, strict=True)})

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    anchors = rows.where(is_anchor).join(pairs, "vec_id")
    parts = {"c_parts": F.lit(max(1, -(-rows.count() // CANDIDATE_ROWS))), "a_parts": F.lit(max(1, -(-pairs.count() // ANCHOR_ROWS)))}
    met = _meet(rows.withColumns(parts), anchors.withColumns(parts), [], search, schema)
    best = _best_of(met, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
