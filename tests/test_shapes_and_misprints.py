"""Sentiment arcs and their groups, and likely misprints, on small made-up tables and by plain code."""

from __future__ import annotations

import itertools
import math
import os
import random

import pytest

from corpus_spark.plans import misprints, story_shapes
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_root
from tests.tables import at, write_tables


def check_groups(rows, groups):
    """No group is empty, and no arc is clearly nearer to the mean of another group."""
    assert {r["shape"] for r in rows} == set(range(1, groups + 1))
    means = {}
    for shape in range(1, groups + 1):
        arcs = [r["arc"] for r in rows if r["shape"] == shape]
        means[shape] = [sum(x) / len(arcs) for x in zip(*arcs, strict=True)]
    for r in rows:
        gaps = {shape: math.dist(r["arc"], mean) for shape, mean in means.items()}
        assert r["distance"] == pytest.approx(gaps[r["shape"]], abs=1e-6)
        assert r["distance"] <= 1.01 * min(gaps.values()) + 1e-6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arcs_match_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(story_shapes.sentiment_arcs(spark, data_dir), duckdb_result(data_dir, story_shapes.SENTIMENT_ARCS_SQL), rel=1e-7)


def test_shapes_of_the_corpus(spark, sf001, tmp_path):
    rows = story_shapes.story_shapes(spark, sf001, f"{tmp_path}/shapes").collect()
    check_groups(rows, 6)
    stored = spark.read.parquet(f"{tmp_path}/shapes/shapes").collect()
    assert sum(r["works"] for r in stored) == len(rows) and len(stored) == 6


def test_arcs_by_hand(spark):
    # Work 1 ends well, work 2 does so twice as strongly, work 3 is the same throughout, work 4 has no match.
    lines = [(1, k, "good" if k == 9 else None, at(0)) for k in range(10)]
    lines += [(2, k, "good good" if k == 19 else "", at(0)) for k in range(20)]
    lines += [(3, k, "good", at(0)) for k in range(10)] + [(4, 0, "table", at(0))]
    folder = write_tables(spark, text_lines=lines, lexicon_entries=[("polar", "good", "positive", None)])
    rows = {r["work_id"]: r for r in story_shapes.story_shapes(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["arc"] == pytest.approx([-1 / 3] * 9 + [3]) and rows[2]["arc"] == pytest.approx(rows[1]["arc"])
    assert rows[3]["arc"] == [0.0] * 10
    check_groups(list(rows.values()), 2)
    assert story_shapes.story_shapes(spark, write_tables(spark)).count() == 0


def test_groups_of_random_arcs(spark):
    rng = random.Random(5)
    arcs = [(k, [rng.gauss(k % 3, 1) for _ in range(10)]) for k in range(300)]
    grouped, _ = story_shapes.group_arcs(spark.createDataFrame(arcs, "work_id long, arc array<double>"), 7)
    check_groups(grouped.collect(), 7)


def one_letter_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misprints_match_all_pairs(spark):
    rng = random.Random(3)
    # Short words over few letters, and long ones around the length where the comparison changes.
    words = {"".join(rng.choices("abé𝒳", k=rng.choice([4, 5, 6]))) for _ in range(300)}
    for size in (31, 32, 33, 34, 61, 400):
        word = "".join(rng.choices("abcdefgh", k=size))
        words |= {word, *(word[:i] + x + word[j:] for i in (0, 1, size // 2, size - 1) for x, j in (("", i + 1), ("z", i + 1), ("z", i)))}
    counts = {word: rng.choice([1, 2, 3, 99, 100, 250, 300, 20_000]) for word in sorted(words)}
    expected = {}
    for a, b in itertools.permutations(counts, 2):
        if counts[b] >= 100 * counts[a] and one_letter_apart(a, b):
            expected[a] = min(expected.get(a, (0, "")), (-counts[b], b))
    found = misprints.likely_misprints(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: (-r["suggestion_n"], r["suggestion"]) for r in found} == expected
    assert len(found) == len(expected) > 50


def test_proofreading_list_by_hand(spark):
    lines = [(1, k, "Table table's", at(0)) for k in range(100)] + [(1, 200, "the TABEL, tabl tablé tables tabke tabke", at(0)), (1, 201, None, at(0))]
    rows = misprints.proofreading_list(spark, write_tables(spark, text_lines=lines)).collect()
    # Two swapped letters are two changes, and a word found twice is too common for this small text.
    assert sorted(tuple(r) for r in rows) == [(1, 200, k, word, 1, "table", 100) for k, word in ((2, "tabl"), (3, "tablé"), (4, "tables"))]
