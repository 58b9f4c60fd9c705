"""Jobs without an exact SQL statement, checked against brute force, bounds and laws on the tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_spark.operators.lines import annotate
from corpus_spark.plans import approximate, frequency, matrix, topic_models
from corpus_spark.plans.common import lines_of, stop_list_of, word_tokens


def test_correlation_matches_direct_computation(spark, sf001):
    comparison = frequency.compare_author_frequencies(spark, sf001).toPandas()
    got = {r.author_id: r for r in frequency.author_frequency_correlation(spark, sf001).collect()}
    assert set(got) == set(comparison["author_id"].unique())
    for author, rows in comparison.groupby("author_id"):
        pairs = rows.dropna(subset=["proportion", "baseline_proportion"])
        x, y = pairs["proportion"].to_numpy(), pairs["baseline_proportion"].to_numpy()
        n = len(x)
        r = float(np.corrcoef(x, y)[0, 1])
        res = got[author]
        assert res.n == n and res.df == n - 2
        assert res.r == pytest.approx(r, rel=1e-9)
        assert res.t == pytest.approx(r * math.sqrt((n - 2) / (1 - r * r)), rel=1e-9)
        z, half = math.atanh(r), 1.959964 / math.sqrt(n - 3)
        assert res.ci_low == pytest.approx(math.tanh(z - half), rel=1e-9)
        assert res.ci_high == pytest.approx(math.tanh(z + half), rel=1e-9)
        assert 0.0 <= res.p_value <= 1.0


def _exact_counts(spark, data_dir):
    tokens = word_tokens(lines_of(spark, data_dir), keep=["work_id"])
    return tokens


def test_approx_distinct_words_within_bounds(spark, sf001):
    exact = {r.work_id: r.d for r in _exact_counts(spark, sf001).groupBy("work_id").agg(F.count_distinct("word").alias("d")).collect()}
    got = {r.work_id: r.distinct_words for r in approximate.approx_distinct_words(spark, sf001).collect()}
    assert set(got) == set(exact)
    for work, d in exact.items():
        assert got[work] == d if d < 100 else abs(got[work] - d) <= 0.05 * d


def test_approx_top_words_within_bounds(spark, sf001):
    tokens = word_tokens(lines_of(spark, sf001), keep=[]).join(stop_list_of(spark, sf001), "word", "left_anti")
    exact = {r.word: r.n for r in tokens.groupBy("word").count().withColumnRenamed("count", "n").collect()}
    total = sum(exact.values())
    got = {r.word: r.n_estimate for r in approximate.approx_top_words(spark, sf001).collect()}
    assert {w for w, n in exact.items() if n > 0.002 * total} <= set(got)
    for word, est in got.items():
        assert exact[word] >= 0.001 * total
        assert abs(est - exact[word]) <= 0.0005 * total


def test_approx_quantiles_are_exact_for_few_chapters(spark, sf001):
    tokens = word_tokens(annotate(lines_of(spark, sf001)), keep=["work_id", "chapter"])
    lengths = tokens.groupBy("work_id", "chapter").count().toPandas()
    got = {r.work_id: (r.q1, r.median, r.q3) for r in approximate.approx_chapter_length_quantiles(spark, sf001).collect()}
    for work, rows in lengths.groupby("work_id"):
        values = sorted(rows["count"])
        n = len(values)
        want = tuple(values[max(1, math.ceil(q * n)) - 1] for q in (0.25, 0.5, 0.75))
        assert got[work] == want


def test_chapter_matrix_round_trips_to_counts(spark, sf001):
    counts = {(r.document, r.word): r.n for r in matrix.chapter_word_counts(spark, sf001).collect()}
    m, vocab = matrix.chapter_matrix(spark, sf001)
    ids = {r.term_id: r.term for r in vocab.collect()}
    assert sorted(ids) == list(range(len(ids)))
    back = {}
    for r in m.collect():
        assert r.term_ids == sorted(r.term_ids) and r.n_terms == len(r.term_ids) and r.total == sum(r.counts)
        for t, c in zip(r.term_ids, r.counts):
            back[(r.document, ids[t])] = c
    assert back == counts


def test_news_topic_laws(spark, sf001):
    beta = topic_models.news_topic_model(spark, sf001)
    sums = beta.groupBy("topic").agg(F.sum("beta").alias("s"), F.min("beta").alias("lo"), F.max("beta").alias("hi")).collect()
    assert sorted(r.topic for r in sums) == [1, 2]
    assert all(abs(r.s - 1) < 1e-6 and r.lo >= 0 and r.hi <= 1 for r in sums)
    gamma = topic_models.news_document_topics(spark, sf001)
    per_doc = gamma.groupBy("doc_id").agg(F.sum("gamma").alias("s"), F.count("topic").alias("k")).collect()
    assert per_doc and all(abs(r.s - 1) < 1e-6 and r.k == 2 for r in per_doc)


def test_pruned_matrix_keeps_terms_of_enough_documents(spark, sf001):
    m, vocab = matrix.stored_matrix(spark, sf001, min_doc_freq=3)
    freq = {r.term: r.doc_freq for r in matrix.dtm_vocabulary(spark, sf001).collect()}
    kept = {r.term for r in vocab.collect()}
    assert kept == {t for t, d in freq.items() if d >= 3}
    assert sorted(r.term_id for r in vocab.collect()) == list(range(len(kept)))
    assert m.agg(F.max(F.array_max("term_ids"))).first()[0] == len(kept) - 1
