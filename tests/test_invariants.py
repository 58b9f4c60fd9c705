"""Invariants on the stored tables: partitions of the token table, shares, partition-independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_spark.plans import frequency, sentiment
from corpus_spark.plans.common import drop_stop_words, keep_stop_words, lines_of, stop_list_of, word_tokens


def test_stop_and_content_tokens_partition_the_tokens(spark, sf001):
    tokens = word_tokens(lines_of(spark, sf001), keep=["work_id"])
    stop = stop_list_of(spark, sf001)
    total = tokens.count()
    assert drop_stop_words(tokens, stop).count() + keep_stop_words(tokens, stop).count() == total


def test_author_shares_sum_to_one(spark, sf001):
    sums = frequency.author_word_shares(spark, sf001).groupBy("author_id").agg(F.sum("proportion").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in sums.collect())


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            top = [tuple(r) for r in frequency.top_words(spark, sf001).collect()]
            arc = sorted(tuple(r) for r in sentiment.sentiment_arc(spark, sf001).collect())
            results.append((top, arc))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_author_attribution_paths_agree(spark, sf001):
    from corpus_spark.plans.common import work_authors
    from corpus_spark.sources import tables

    words = word_tokens(lines_of(spark, sf001), keep=["work_id"])
    authors = work_authors(tables.works(spark, sf001))
    broadcast = sorted(tuple(r) for r in frequency.attribute_counts(words, authors).collect())
    shuffled = sorted(tuple(r) for r in frequency.attribute_counts(words, authors, broadcast_max_rows=1).collect())
    assert broadcast == shuffled and broadcast
