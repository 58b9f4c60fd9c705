"""Document-term matrices round-trip, topic models obey their laws, sketches keep their bounds."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_spark.operators.dtm import cast_matrix, index_terms, positive_cells, tidy_matrix
from corpus_spark.operators.sketches import distinct_counts, heavy_hitters, quantiles
from corpus_spark.operators import variational
from corpus_spark.operators.topics import fit_best_topics, fit_each, fit_topics, log_likelihoods, matrix_vectors
from corpus_spark.plans import topic_models
from tests.tables import at, write_tables


def _cells(spark):
    # Split cells that must be added, a zero cell and a cell that sums to zero.
    rows = [(1, "a", 2), (1, "a", 1), (1, "b", 1), (2, "b", 0), (2, "c", 4), (3, "d", 1), (3, "d", -1), (2, "a", 5)]
    return spark.createDataFrame(rows, "doc_id long, term string, count long")


def test_matrix_round_trip(spark):
    cells = positive_cells(_cells(spark), "doc_id", "term", "count")
    vocab = index_terms(cells.select("term"))
    assert sorted((r.term, r.term_id) for r in vocab.collect()) == [("a", 0), ("b", 1), ("c", 2)]
    matrix = cast_matrix(cells, vocab, "doc_id", "term", "count")
    got = {r.doc_id: (r.term_ids, r.counts, r.n_terms, r.total) for r in matrix.collect()}
    assert got == {1: ([0, 1], [3, 1], 2, 4), 2: ([0, 2], [5, 4], 2, 9)}
    back = sorted(tuple(r) for r in tidy_matrix(matrix, vocab, "doc_id").collect())
    assert back == sorted(tuple(r) for r in cells.collect())


def _planted_corpus(spark, docs_per_topic=12, seed=7):
    rng = random.Random(seed)
    topics = [[f"w{t}_{i}" for i in range(15)] for t in range(2)]
    rows = []
    for t, vocab in enumerate(topics):
        for d in range(docs_per_topic):
            for _ in range(60):
                rows.append((t * 100 + d, rng.choice(vocab)))
    df = spark.createDataFrame(rows, "doc long, term string")
    return df.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("n"))


def test_lda_laws_and_planted_recovery(spark):
    cells = _planted_corpus(spark)
    vocab = index_terms(cells.select("term")).cache()
    matrix = cast_matrix(cells, vocab, "doc", "term", "n").repartition(4, "doc").sortWithinPartitions("doc")
    vectors = matrix_vectors(matrix, "doc", vocab.count())
    model = fit_topics(vectors, vocab, k=2, seed=1234, max_iter=30)
    beta = model.beta()
    sums = {r.topic: r.s for r in beta.groupBy("topic").agg(F.sum("beta").alias("s")).collect()}
    assert set(sums) == {1, 2} and all(abs(s - 1) < 1e-6 for s in sums.values())
    assert beta.where((F.col("beta") < 0) | (F.col("beta") > 1)).count() == 0
    gamma = model.gamma(vectors, "doc")
    per_doc = gamma.groupBy("doc").agg(F.sum("gamma").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-6 for r in per_doc)
    best = {r.doc: r.topic for r in gamma.orderBy(F.desc("gamma")).dropDuplicates(["doc"]).collect()}
    group_a = {best[d] for d in best if d < 100}
    group_b = {best[d] for d in best if d >= 100}
    assert len(group_a) == 1 and len(group_b) == 1 and group_a != group_b
    again = fit_topics(vectors, vocab, k=2, seed=1234, max_iter=30).beta()
    a = sorted((r.topic, r.term, round(r.beta, 12)) for r in beta.collect())
    b = sorted((r.topic, r.term, round(r.beta, 12)) for r in again.collect())
    assert a == b


def test_topics_that_are_still_alike_settle_in_few_rounds(monkeypatch):
    rng = np.random.default_rng(3)
    topics = np.exp(variational.expected_log(rng.gamma(100, 0.01, (4, 300))))
    terms = np.argsort(rng.random((20, 300)))[:, :200]
    counts, prior, rounds = rng.integers(1, 9, terms.shape).astype(float), np.full(4, 0.25), []
    log = variational.expected_log
    monkeypatch.setattr(variational, "expected_log", lambda x: rounds.append(1) or log(x))
    weights, ratios = variational.infer(topics, prior, terms, counts)
    assert len(rounds) < 200
    shares = np.exp(log(weights))
    used = topics[:, terms].swapaxes(0, 1)
    assert np.allclose(ratios, counts / (shares[:, None] @ used)[:, 0])
    assert np.abs(prior + shares * (used @ ratios[:, :, None])[:, :, 0] - weights).mean(1).max() <= variational.SETTLED
    assert np.allclose(weights.sum(1), prior.sum() + counts.sum(1), atol=0.01)


def test_slow_documents_settle_without_thousands_of_plain_steps(monkeypatch):
    rng = np.random.default_rng(0)
    topics = np.exp(variational.expected_log(rng.gamma(100, 0.01, (4, 900))))
    terms = np.argsort(rng.random((60, 900)))[:, :300]
    counts, rounds, log = rng.integers(1, 9, terms.shape).astype(float), [], variational.expected_log
    monkeypatch.setattr(variational, "expected_log", lambda x: rounds.append(1) or log(x))
    weights, ratios = variational.infer(topics, np.full(4, 0.25), terms, counts)
    assert len(rounds) < 2000
    again = 0.25 + np.exp(log(weights)) * (topics[:, terms].swapaxes(0, 1) @ ratios[:, :, None])[:, :, 0]
    assert np.abs(again - weights).mean(1).max() <= variational.SETTLED


def test_fits_that_share_their_jobs_equal_single_ones(spark):
    cells = _planted_corpus(spark)
    vocab = index_terms(cells.select("term")).cache()
    vectors = matrix_vectors(cast_matrix(cells, vocab, "doc", "term", "n"), "doc", vocab.count()).repartition(2, "doc").sortWithinPartitions("doc").cache()
    together = fit_each(vectors, vocab, [(2, 1), (3, 5)], max_iter=2)
    alone = [fit_topics(vectors, vocab, 2, seed=1, max_iter=2), fit_topics(vectors, vocab, 3, seed=5, max_iter=2)]
    assert all(np.allclose(a.model.weights, b.model.weights) for a, b in zip(together, alone))
    assert log_likelihoods(vectors, [fit.model for fit in together]) == pytest.approx([fit.model.logLikelihood(vectors) for fit in alone])


def test_tasks_of_a_fit_follow_the_size_of_the_matrix(spark, monkeypatch):
    cells = _planted_corpus(spark)
    vocab = index_terms(cells.select("term"))
    matrix = cast_matrix(cells, vocab, "doc", "term", "n")
    monkeypatch.setattr(topic_models, "fit_best_topics", lambda documents, *_: documents.rdd.getNumPartitions())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        parts, _ = topic_models.fit_matrix(matrix, vocab, "doc", 2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert parts == spark.sparkContext.defaultParallelism
    assert topic_models.fit_partitions(cells=40_000_000, weights=100_000, least=8, most=200) == 100
    assert topic_models.fit_partitions(cells=400_000_000, weights=100_000, least=8, most=200) == 200


def test_distinct_counts_exact_when_small(spark):
    rng = random.Random(3)
    rows = [(1, f"w{rng.randint(0, 40)}") for _ in range(300)] + [(2, f"v{i}") for i in range(3000)] + [(3, None)]
    df = spark.createDataFrame(rows, "g long, word string")
    got = {r.g: r.d for r in distinct_counts(df, ["g"], "word", "d").collect()}
    exact = {g: len({w for gg, w in rows if gg == g and w is not None}) for g in (1, 2, 3)}
    assert got[1] == exact[1] and got[3] == 0
    assert abs(got[2] - exact[2]) <= 0.05 * exact[2]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    words = ["hot"] * 3000 + ["warm"] * 400 + ["tepid"] * 60 + [f"rare{rng.randint(0, 20000)}" for _ in range(20000)]
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    got = {r.item: r.n_estimate for r in heavy_hitters(df, "word", report_share=0.0015, error_share=0.0005).collect()}
    n = len(words)
    exact = Counter(words)
    assert {"hot", "warm"} <= set(got)
    for item, est in got.items():
        assert exact[item] >= 0.001 * n
        assert abs(exact[item] - est) <= 0.0005 * n


def test_quantiles_exact_for_small_groups(spark):
    rng = random.Random(5)
    rows = [(g, rng.randint(1, 500)) for g in range(4) for _ in range(rng.randint(1, 90))]
    df = spark.createDataFrame(rows, "g long, x long")
    got = {r.g: r._q for r in quantiles(df, ["g"], "x", [0.25, 0.5, 0.75]).collect()}
    for g in range(4):
        vals = sorted(x for gg, x in rows if gg == g)
        want = [vals[max(1, math.ceil(q * len(vals))) - 1] for q in (0.25, 0.5, 0.75)]
        assert got[g] == want


def test_adjusted_rand_rewards_only_real_agreement(spark):
    rows = [(w, w % 2, 1, 5 - w) for w in range(4) for _ in range(6)]
    labels = spark.createDataFrame(rows, "work int, half int, single int, renamed int")
    assert topic_models.adjusted_rand(labels, "work", "renamed") == pytest.approx(1.0)
    assert topic_models.adjusted_rand(labels, "work", "single") == 0.0
    assert 0.0 < topic_models.adjusted_rand(labels, "work", "half") < 1.0
    assert topic_models.adjusted_rand(labels.limit(0), "work", "half") == 0.0


@pytest.fixture(scope="module")
def chapters_folder(spark):
    # Made-up works: each has its own small vocabulary and eight chapters of 60 words. Work 5 was
    # added last and repeats the vocabulary of work 1.
    rng = random.Random(5)
    lines = []
    for work in (1, 2, 3, 4, 5):
        for chapter in range(8):
            text = " ".join(f"w{work % 4}x{rng.randint(0, 9)}" for _ in range(60))
            lines += [(work, 2 * chapter, f"Chapter {chapter + 1}", at(0)), (work, 2 * chapter + 1, text, at(0))]
    works = [(w, f"Work {w}", w, None, None, None, True, at(w)) for w in (1, 2, 3, 4, 5)]
    counts = [(d, f"{'ab'[d % 2]}{i}", 1 + (d + i) % 3) for d in range(12) for i in range(10)]
    return write_tables(spark, text_lines=lines, works=works, term_counts=counts)


def _rounded(df):
    return sorted((*row[:-1], round(row[-1], 6)) for row in map(tuple, df.collect()))


def test_saved_models_give_the_same_topics(spark, chapters_folder, tmp_path):
    jobs = [
        (topic_models.news_topic_model, topic_models.news_document_topics),
        (topic_models.chapter_topic_model, topic_models.chapter_document_topics),
    ]
    for k, (fit, use) in enumerate(jobs):
        path = str(tmp_path / f"model{k}")
        fit(spark, chapters_folder, path=path)
        assert _rounded(use(spark, chapters_folder, path)) == _rounded(use(spark, chapters_folder))


def test_topic_count_scan_reports_every_count(spark, chapters_folder):
    found = topic_models.topic_count_scan(spark, chapters_folder, counts=(2, 4)).collect()
    assert [r.k for r in found] == [2, 4]
    assert all(r.log_likelihood < 0 < r.log_perplexity for r in found)


def test_new_chapters_get_the_topic_of_known_ones(spark, chapters_folder):
    found = topic_models.classify_new_chapters(spark, chapters_folder).collect()
    assert {r.document for r in found} == {f"5_{n}" for n in range(1, 9)}
    assert len({r.topic for r in found}) == 1 and all(r.gamma > 0.5 for r in found)


def test_works_with_separate_vocabularies_are_told_apart(spark, chapters_folder):
    recovery = topic_models.planted_topic_recovery(spark, chapters_folder, work_ids=[1, 2, 3, 4]).collect()
    assert {r.topic for r in recovery} == {1, 2, 3, 4}
    assert all(r.adjusted_rand > 0.95 and r.purity == 1 for r in recovery)
    assert topic_models.recover_books_from_chapters(spark, chapters_folder, work_ids=[1, 2, 3, 4]).collect() == []


def test_the_best_of_several_fits_is_kept(spark):
    cells = _planted_corpus(spark)
    vocab = index_terms(cells.select("term")).cache()
    vectors = matrix_vectors(cast_matrix(cells, vocab, "doc", "term", "n"), "doc", vocab.count()).repartition(2, "doc").sortWithinPartitions("doc").cache()
    alone = [fit_best_topics(vectors, vocab, 3, [seed], max_iter=3).model.logLikelihood(vectors) for seed in (1, 2, 3)]
    assert len(set(alone)) == 3
    assert fit_best_topics(vectors, vocab, 3, [1, 2, 3], max_iter=3).model.logLikelihood(vectors) == pytest.approx(max(alone))


def test_chapter_jobs_on_chosen_and_all_works(spark, chapters_folder):
    folder = chapters_folder
    recovery = topic_models.planted_topic_recovery(spark, folder).collect()
    assert sorted((r.work_id, r.chapters) for r in recovery) == [(w, 8) for w in (1, 2, 3, 4, 5)]
    assert all(-1 <= r.adjusted_rand <= 1 and 0 <= r.purity <= 1 for r in recovery)
    flagged = topic_models.recover_books_from_chapters(spark, folder, work_ids=[1, 2]).collect()
    assert {r.work_id for r in flagged} | {r.consensus_work_id for r in flagged} <= {1, 2}
