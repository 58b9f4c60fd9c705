"""Golden cases of the frequency, sentiment and topic-table analyses on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from corpus_spark.functions.stats import pearson_aggregates, pearson_test
from corpus_spark.operators.ranking import top_n_with_ties
from corpus_spark.plans import frequency, sentiment, topic_tables


def test_polarity_and_score_arcs(spark):
    tokens = spark.createDataFrame(
        [(1, 1, "good"), (1, 79, "bad"), (1, 79, "bad"), (1, 80, "good"), (1, 160, "table")],
        "work_id long, linenumber long, word string",
    )
    pairs = spark.createDataFrame([("good", "positive"), ("bad", "negative")], "word string, sentiment string")
    scores = spark.createDataFrame([("good", 3), ("bad", -2)], "word string, value int")
    arc = {r["index"]: r.sentiment for r in sentiment.polarity_arc(tokens, pairs, ["work_id"]).collect()}
    scored = {r["index"]: r.sentiment for r in sentiment.score_arc(tokens, scores, ["work_id"]).collect()}
    assert arc == {0: -1, 1: 1}
    assert scored == {0: -1, 1: 3}


def test_word_with_both_labels_counts_for_both(spark):
    tokens = spark.createDataFrame([(1, 5, "odd")], "work_id long, linenumber long, word string")
    pairs = spark.createDataFrame([("odd", "positive"), ("odd", "negative")], "word string, sentiment string")
    (row,) = sentiment.polarity_arc(tokens, pairs, ["work_id"]).collect()
    assert (row.positive, row.negative, row.sentiment) == (1, 1, 0)


def test_compare_shares_keeps_nulls(spark):
    # Baseline author 1: cat cat dog 1811 -> clean words cat, cat, dog, NULL.
    # Author 2: cat bird 42 42 -> cat, bird, NULL, NULL.
    words = [(1, "cat"), (1, "cat"), (1, "dog"), (1, None), (2, "cat"), (2, "bird"), (2, None), (2, None)]
    df = spark.createDataFrame(words, "author_id long, word string")
    counts = df.groupBy("author_id", "word").agg(F.count(F.lit(1)).alias("n"))
    shares = frequency.author_shares(counts)
    got = {r.word: (r.proportion, r.baseline_proportion) for r in frequency.compare_shares(shares, 1, [2]).collect()}
    assert got == {"cat": (0.25, 0.5), "dog": (None, 0.25), "bird": (0.25, None), None: (0.5, 0.25)}


def test_pearson_test_values(spark):
    pairs = [(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0), (5.0, 5.0), (6.0, None)]
    df = spark.createDataFrame([("a", x, y) for x, y in pairs] + [("c", 1.0, float(i)) for i in range(5)], "g string, x double, y double")
    got = {r.g: r for r in pearson_test(df.groupBy("g").agg(*pearson_aggregates("x", "y")), ["g"]).collect()}
    a = got["a"]
    assert a.n == 5 and a.df == 3
    assert a.r == pytest.approx(0.8)
    assert a.t == pytest.approx(2.309401, rel=1e-6)
    assert a.p_value == pytest.approx(0.104088, rel=1e-5)
    assert a.ci_low == pytest.approx(-0.279640, rel=1e-5) and a.ci_high == pytest.approx(0.986196, rel=1e-5)
    assert got["c"].r is None and got["c"].p_value is None


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("g", 5), ("g", 3), ("g", 3), ("g", 1)], "k string, w long")
    assert top_n_with_ties(df, ["k"], "w", 2).count() == 3


def _classified(spark):
    rows = [("A", 1, 1), ("A", 2, 1), ("A", 3, 2), ("B", 1, 1), ("B", 2, 1), ("B", 3, 3), ("C", 1, 2), ("C", 2, 2)]
    return spark.createDataFrame([(t, c, k, 0.9) for t, c, k in rows], "title string, chapter long, topic int, gamma double")


def test_consensus_and_misclassified(spark):
    classified = _classified(spark)
    cons = topic_tables.consensus(classified)
    assert sorted(map(tuple, cons.collect())) == [("A", 1), ("B", 1), ("C", 2)]
    flagged = sorted((r.title, r.chapter, r.consensus) for r in topic_tables.misclassified(classified, cons).collect())
    assert flagged == [("A", 1, "B"), ("A", 2, "B"), ("A", 3, "C"), ("B", 1, "A"), ("B", 2, "A")]


def test_box_stats(spark):
    df = spark.createDataFrame([("t", 1, float(v)) for v in (1, 2, 3, 4, 5, 100)], "title string, topic int, gamma double")
    (r,) = topic_tables.box_stats(df, ["title", "topic"]).collect()
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (1.0, 5.0, 1)


def test_negative_chapter_ratios_keep_ties(spark):
    words = {0: ["bad", "bad"], 1: ["bad", "x", "y", "z"], 2: ["bad", "bad"] + ["w"] * 6, 3: ["w"] * 5}
    rows = [(1, ch, w) for ch, ws in words.items() for w in ws]
    tokens = spark.createDataFrame(rows, "work_id long, chapter long, word string")
    flags = spark.createDataFrame([("bad", True)], "word string, polar_negative boolean")
    ratios = sentiment.negative_chapter_ratios(tokens, flags)
    best = ratios.where(F.col("ratio") == ratios.agg(F.max("ratio")).first()[0])
    assert sorted((r.chapter, r.ratio) for r in best.collect()) == [(1, 0.25), (2, 0.25)]


def test_comparison_weights(spark):
    counts = spark.createDataFrame(
        [("good", "positive", 3), ("fine", "positive", 1), ("bad", "negative", 1), ("fine", "negative", 1)],
        "word string, sentiment string, n long",
    )
    got = {r.word: (r.sentiment, r.weight) for r in sentiment.comparison_weights_of(counts).collect()}
    assert got["good"] == ("positive", pytest.approx(0.375))
    assert got["bad"] == ("negative", pytest.approx(0.25))
    assert got["fine"] == ("negative", pytest.approx(0.125))


def test_log_ratio_filter(spark):
    beta = spark.createDataFrame(
        [(1, "a", 0.002), (2, "a", 0.008), (1, "b", 0.001), (2, "b", 0.001), (1, "c", 0.004), (2, "c", 0.0005)],
        "topic int, term string, beta double",
    )
    got = {r.term: r.log_ratio for r in topic_tables.log_ratio(beta).collect()}
    assert set(got) == {"a", "c"}
    assert got["a"] == pytest.approx(2.0) and got["c"] == pytest.approx(-3.0)
    assert not math.isnan(got["a"])


def test_split_keys_at_last_separator(spark):
    df = spark.createDataFrame(
        [("chapters", "A_b_12", 1, 0.5), ("chapters", "NA_3", 2, 0.5), ("chapters", "x_y", 1, 1.0), ("chapters", "plain", 1, 1.0)],
        "model string, document string, topic int, gamma double",
    )
    got = [(r.title, r.chapter) for r in topic_tables.split_keys(df).collect()]
    assert got == [("A_b", 12), ("NA", 3), ("x", None), ("plain", None)]


def test_reorder_levels_and_within(spark):
    from corpus_spark.operators.ranking import reorder_levels, reorder_within

    df = spark.createDataFrame(
        [("b", "t1", 4.0), ("b", "t1", 2.0), ("a", "t1", 1.0), ("c", "t2", 3.0), ("a", "t2", 9.0)],
        "word string, topic string, x double",
    )
    levels = {r.word: r.position for r in reorder_levels(df, "word", "x").select("word", "position").distinct().collect()}
    assert levels == {"b": 1, "c": 2, "a": 3}
    within = {(r.topic, r.word, r.x): r.position for r in reorder_within(df, "word", "x", ["topic"]).collect()}
    assert within[("t1", "a", 1.0)] == 1 and within[("t1", "b", 4.0)] == 3 and within[("t2", "a", 9.0)] == 2


def test_keys_of_titles_with_line_breaks(spark):
    from corpus_spark.plans.topic_tables import split_keys

    keys = spark.createDataFrame([("Main\r\nSub_12", 1), ("A_b\nc_3", 2)], "document string, topic int")
    assert {tuple(r) for r in split_keys(keys).collect()} == {("Main\r\nSub", 12, 1), ("A_b\nc", 3, 2)}


def test_any_number_of_authors_is_compared(spark):
    from corpus_spark.plans.frequency import compare_shares

    shares = spark.createDataFrame([(a, "w", 1, 1.0) for a in range(13)], "author_id long, word string, n long, proportion double")
    assert {r["author_id"] for r in compare_shares(shares, 0, range(1, 13)).collect()} == set(range(1, 13))
