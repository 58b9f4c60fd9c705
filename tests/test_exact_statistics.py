"""Quartiles, sentence lengths, similarities and broadcast limits, on made-up rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_spark.operators import similarity
from corpus_spark.operators.ranking import group_quantiles
from corpus_spark.operators.tokenize import sentence_lengths, sentences
from corpus_spark.session import fits_broadcast


def test_quantiles_are_exact_and_interpolated(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([0.5, rng.random()])) for g in ("a", "b", None) for _ in range(101 + len(g or ""))] + [("one", 3.0), ("none", None)]
    found = group_quantiles(spark.createDataFrame(rows, "g string, x double").repartition(5), ["g"], "x", {"low": 0.1, "mid": 0.5, "top": 1.0}).collect()
    assert {r.g for r in found} == {"a", "b", None, "one"}
    for r in found:
        assert [r.low, r.mid, r.top] == pytest.approx(np.quantile([x for g, x in rows if g == r.g and x is not None], [0.1, 0.5, 1.0]))


def test_sentence_lengths_equal_those_of_built_sentences(spark):
    rng = random.Random(8)
    parts = ["Word", "word.", "  ", "\t", "End!” ", "(no)", "“Yes?", " İ", "Mr. A", "", "a.  B"]
    lines = [(w, 3 * k, rng.choice([None, "", " \t ", " ".join(rng.choices(parts, k=rng.randint(1, 4)))])) for w in range(12) for k in range(25)]
    lines += [(90, 0, "  "), (90, 1, None), (91, 0, " alone "), (92, 0, None), (92, 5, "  a  "), (92, 9, "b "), (92, 11, " ")]
    table = spark.createDataFrame(lines, "work_id long, pos long, text string")
    built = sentences(table, block_bits=3).select("work_id", (F.col("sentence_index") - 1).alias("piece_id"), F.length("sentence").alias("chars"))
    found = sorted(tuple(r) for r in sentence_lengths(table, block_bits=3).collect())
    assert found == sorted(tuple(r) for r in built.collect()) and len(found) > 50
    assert (91, 0, 5) in found and (92, 0, 5) in found  # "alone" and "a   b"


@pytest.mark.parametrize("blocks", [None, (40, 3)])
def test_most_similar_vectors_match_all_pairs(spark, monkeypatch, blocks):
    if blocks:  # many small blocks and few columns at once
        monkeypatch.setattr(similarity, "BLOCK_COUNTS", blocks[0])
        monkeypatch.setattr(similarity, "BLOCK_VECTORS", blocks[1])
    rng = np.random.default_rng(6)
    dense = rng.poisson(0.4, (40, 60)) * rng.integers(1, 9, (40, 60))
    dense[7], dense[5, :] = dense[9], 0  # equal candidates, and a vector without words
    dense[5, 59], dense[:5, 59], dense[6:, 59] = 3, 0, 0  # a word of one vector alone
    rows = [(int(k), f"w{t}", int(dense[k, t])) for k, t in zip(*np.nonzero(dense))]
    table = spark.createDataFrame(rows, "id long, word string, n long")
    found = {r.id: (r.match, r.similarity) for r in similarity.most_similar(table.where("id < 6 OR id > 30"), table.where("id BETWEEN 6 AND 30")).collect()}
    lengths = np.sqrt((dense * dense).sum(1))
    cosine = (dense @ dense.T) / lengths / lengths[:, None]
    assert set(found) == {*range(5), *range(31, 40)}
    for k, (match, value) in found.items():
        assert match == 6 + int(np.round(cosine[k, 6:31], 12).argmax()) and value == pytest.approx(cosine[k, match])


def test_early_dropping_keeps_the_best():
    rng = np.random.default_rng(1)
    dense = rng.poisson(0.3, (30, 200)) * (1 + 50 * (rng.random((30, 200)) < 0.02))
    at, terms = np.nonzero(dense)
    vectors = (at, terms, dense[at, terms].astype(float))
    found, match, value = similarity.best_matches(vectors, vectors, columns=5)
    assert list(found) == list(match) == list(range(30)) and value == pytest.approx(np.ones(30))


def test_matching_full_blocks_takes_little_memory():
    counts, rng = similarity.BLOCK_COUNTS, np.random.default_rng(3)
    sides = [(np.repeat(np.arange(50, dtype=np.int32), counts // 50), rng.integers(0, 50_000, counts), np.ones(counts)) for _ in range(2)]
    tracemalloc.start()
    similarity.best_matches(*sides)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000


def test_broadcast_limits_count_rows_and_bytes(spark):
    table = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.array(F.lit("y"), F.lit(None)).alias("list"))
    assert fits_broadcast(table) and fits_broadcast(table, 10, 20_000)
    assert not fits_broadcast(table, 9)
    assert not fits_broadcast(table, 10, 9_000)
    assert fits_broadcast(table.limit(0), 0, 0)
