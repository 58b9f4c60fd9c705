"""Blocked running sums and carries agree with a direct pass in order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_spark.operators.scan import ordered_scan, rank_within


def _random_rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # One hot group with most rows, some small groups, gaps of very different sizes.
    for group, size in [(1, 400), (2, 7), (3, 1), (4, 60)]:
        pos = rng.randint(-50, 50)
        for _ in range(size):
            pos += rng.choice([1, 1, 2, 17, 300, 70000])
            flag = rng.random() < 0.2
            val = rng.choice([None, None, True, False])
            rows.append((group, pos, int(flag), val))
    rng.shuffle(rows)
    return rows


def _expected(rows):
    out = {}
    for group in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == group), key=lambda r: r[1])
        total, flags, last = 0, 0, None
        for r in mine:
            total += 1
            flags += r[2]
            out[(group, r[1])] = (total, flags, last)
            if r[3] is not None:
                last = r[3]
    return out


@pytest.mark.parametrize("block_bits,levels", [(1, 1), (2, 2), (3, 3), (12, 3)])
def test_scan_matches_direct_pass(spark, block_bits, levels):
    rows = _random_rows(block_bits * 10 + levels)
    df = spark.createDataFrame(rows, "g long, pos long, flag int, val boolean")
    got = ordered_scan(
        df,
        ["g"],
        "pos",
        sums={"n": F.lit(1).cast("bigint"), "flags": F.col("flag").cast("bigint")},
        carries={"prev": F.col("val")},
        block_bits=block_bits,
        levels=levels,
    ).collect()
    expected = _expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.flags, r.prev) == expected[(r.g, r.pos)]


def test_rank_within_is_dense_per_group(spark):
    rows = [(g, p) for g in range(3) for p in range(0, 3000 * (g + 1), g + 1)]
    df = spark.createDataFrame(rows, "g long, p long")
    got = rank_within(df, ["g"], "p", "r", block_bits=4).groupBy("g").agg(
        F.min("r").alias("lo"), F.max("r").alias("hi"), F.count("r").alias("n"), F.count_distinct("r").alias("d")
    )
    for r in got.collect():
        assert (r.lo, r.hi) == (1, r.n) and r.d == r.n
