"""Word frequencies of the corpus and comparisons between authors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_spark.functions import patterns
from corpus_spark.functions.stats import pearson_aggregates, pearson_test
from corpus_spark.functions.text import first_match
from corpus_spark.operators.ranking import number_in_order, share_of_group, top_n_with_ties
from corpus_spark.plans.common import (
    CORPUS_SQL,
    drop_stop_words,
    lines_of,
    stop_list_of,
    word_tokens,
    work_authors,
)
from corpus_spark.session import BROADCAST_MAX_ROWS, fits_broadcast
from corpus_spark.sources import tables

BASELINE_AUTHOR = 500
# The authors that the comparisons with the baseline list, unless others are named.
COMPARED_AUTHORS = (10000011, 10000013)


# ---------------------------------------------------------------- DataFrame-level analyses


def word_frequencies(tokens: DataFrame, stop: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences ``n`` of each word left after stop-word removal, per ``by`` group."""
    return drop_stop_words(tokens, stop).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_k_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words with the largest ``n``, ties broken by word, with ``rank`` 1..k."""
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word")))
    return top.select(rank.alias("rank"), "word", "n")


def frequent_words_of(counts: DataFrame, above: int = 600) -> DataFrame:
    """Words with ``n`` strictly above a threshold, with their 1-based chart ``position``
    (ascending ``n``, ties by word)."""
    kept = counts.where(F.col("n") > above)
    return number_in_order(kept.select("word", "n"), ["n", "word"], "position")


def cloud_weights_of(counts: DataFrame, max_words: int = 100, min_count: int = 3) -> DataFrame:
    """The ``max_words`` most frequent words (``n >= min_count``) with ``weight = n / max n``."""
    top = counts.where(F.col("n") >= min_count).orderBy(F.desc("n"), F.asc("word")).limit(max_words)
    return top.select("word", "n", (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def attribute_counts(words: DataFrame, authors: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``(author_id, word, n)`` from word occurrences carrying ``work_id``.

    When the work-to-author table is small enough to broadcast, every occurrence is tagged with
    its author in the scan and counted once per (author, word). Otherwise occurrences are first
    counted per (work, word), which shrinks them before the shuffle join with the catalogue.
    """
    if fits_broadcast(authors, broadcast_max_rows):
        tagged = words.join(F.broadcast(authors), on="work_id", how="inner")
        return tagged.groupBy("author_id", "word").agg(F.count(F.lit(1)).alias("n"))
    per_work = words.groupBy("work_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_work.join(authors, on="work_id", how="inner")
        .groupBy("author_id", "word")
        .agg(F.sum("n").alias("n"))
    )


def author_counts(tokens: DataFrame, stop: DataFrame, authors: DataFrame) -> DataFrame:
    """``(author_id, word, n)`` of non-stop words from tokens carrying ``work_id``."""
    return attribute_counts(drop_stop_words(tokens, stop), authors)


def author_shares(counts: DataFrame) -> DataFrame:
    """Add ``proportion = n / author's total`` to ``(author_id, word, n)``."""
    return share_of_group(counts, ["author_id"], "n", "proportion")


def compare_shares(
    shares: DataFrame, baseline: int, others: Sequence[int], word: str = "word"
) -> DataFrame:
    """Each listed author's share of every word beside the baseline author's share.

    ``shares`` is ``(author_id, word, proportion)``. The result has one row per (word, listed
    author) over every word that the baseline or a listed author uses; a share is NULL, not 0,
    where the author does not use the word, and a NULL word is a word of its own. One
    aggregation by word gathers the word's shares into a map keyed by author (at most one entry
    per listed author), and the listed authors are then generated from that row, so the union
    vocabulary meets every listed author without a join or a cross product.
    """
    others = [int(a) for a in others if int(a) != int(baseline)]
    authors = [int(baseline)] + others
    per_word = (
        shares.where(F.col("author_id").isin(authors))
        .groupBy(F.col(word).alias("word"))
        .agg(F.map_from_entries(F.collect_list(F.struct("author_id", "proportion"))).alias("_shares"))
    )
    listed = F.array(*[F.lit(a).cast("bigint") for a in others]) if others else F.array().cast("array<bigint>")
    pairs = per_word.select("word", "_shares", F.explode(listed).alias("author_id"))
    proportion = F.element_at("_shares", F.col("author_id")).cast("double")
    base = F.element_at("_shares", F.lit(int(baseline)).cast("bigint")).cast("double")
    return pairs.select(
        "word",
        "author_id",
        proportion.alias("proportion"),
        base.alias("baseline_proportion"),
        F.abs(base - proportion).alias("abs_diff"),
    )


def correlate_shares(comparison: DataFrame) -> DataFrame:
    """Pearson test of each author's shares against the baseline's, over complete pairs."""
    sums = comparison.groupBy("author_id").agg(*pearson_aggregates("proportion", "baseline_proportion"))
    return pearson_test(sums, ["author_id"])


# ---------------------------------------------------------------- jobs over the stored tables


def _corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = word_tokens(lines_of(spark, data_dir), keep=[])
    return word_frequencies(tokens, stop_list_of(spark, data_dir))


def _author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = word_tokens(lines_of(spark, data_dir), keep=["work_id"])
    authors = work_authors(tables.works(spark, data_dir))
    return author_counts(tokens, stop_list_of(spark, data_dir), authors)


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every non-stop word in the clean lines: ``word, n``."""
    return _corpus_counts(spark, data_dir)


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent non-stop words of the corpus: ``rank, word, n``."""
    return top_k_words(_corpus_counts(spark, data_dir), k)


def frequent_words(spark: SparkSession, data_dir: str, above: int = 600) -> DataFrame:
    """Non-stop words used more than 600 times, in chart order: ``word, n, position``."""
    return frequent_words_of(_corpus_counts(spark, data_dir), above)


def cloud_weights(spark: SparkSession, data_dir: str, max_words: int = 100) -> DataFrame:
    """Word-cloud weights of the 100 most frequent non-stop words: ``word, n, weight``."""
    return cloud_weights_of(_corpus_counts(spark, data_dir), max_words)


def author_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-stop word counts per author: ``author_id, word, n``."""
    return _author_counts(spark, data_dir)


def author_word_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's word shares: ``author_id, word, n, proportion``."""
    return author_shares(_author_counts(spark, data_dir))


def author_top_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each author's ten most frequent non-stop words, ties kept: ``author_id, word, n, rank``."""
    return top_n_with_ties(_author_counts(spark, data_dir), ["author_id"], "n", n, rank_name="rank")


def common_top_words_of(counts: DataFrame, a: int, b: int, n: int = 10) -> DataFrame:
    """Words in the top ``n`` (ties kept) of both authors, with each author's count."""
    top = top_n_with_ties(counts.where(F.col("author_id").isin([a, b])), ["author_id"], "n", n)
    ta = top.where(F.col("author_id") == a).select("word", F.col("n").alias("n_a"))
    tb = top.where(F.col("author_id") == b).select("word", F.col("n").alias("n_b"))
    return ta.join(tb, on="word", how="inner")


def common_top_words(spark: SparkSession, data_dir: str, a: int = BASELINE_AUTHOR, b: int = COMPARED_AUTHORS[0]) -> DataFrame:
    """Words in the top ten of two authors at once: ``word, n_a, n_b``."""
    return common_top_words_of(_author_counts(spark, data_dir), a, b)


def _clean_author_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = word_tokens(lines_of(spark, data_dir), keep=["work_id"])
    kept = drop_stop_words(tokens, stop_list_of(spark, data_dir))
    cleaned = kept.select("work_id", first_match("word", patterns.CLEAN_WORD).alias("word"))
    authors = work_authors(tables.works(spark, data_dir))
    return author_shares(attribute_counts(cleaned, authors))


def compare_author_frequencies(
    spark: SparkSession,
    data_dir: str,
    baseline: int = BASELINE_AUTHOR,
    others: Sequence[int] = COMPARED_AUTHORS,
) -> DataFrame:
    """Listed authors' word shares beside the baseline author's over the union vocabulary.

    Words are the letters-and-apostrophes core of each non-stop word. Columns: ``word, author_id,
    proportion, baseline_proportion, abs_diff``.
    """
    return compare_shares(_clean_author_shares(spark, data_dir), baseline, others)


def author_frequency_correlation(
    spark: SparkSession,
    data_dir: str,
    baseline: int = BASELINE_AUTHOR,
    others: Sequence[int] = COMPARED_AUTHORS,
) -> DataFrame:
    """Pearson test of each listed author's shares against the baseline's:
    ``author_id, n, r, t, df, p_value, ci_low, ci_high``."""
    comparison = compare_author_frequencies(spark, data_dir, baseline, others)
    tested = correlate_shares(comparison)
    listed = spark.createDataFrame([(int(a),) for a in others if int(a) != baseline], "author_id bigint")
    return listed.join(tested, on="author_id", how="left").select(
        "author_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r", "t", "df", "p_value", "ci_low", "ci_high"
    )


def shared_vocabulary(spark: SparkSession, data_dir: str, baseline: int = BASELINE_AUTHOR) -> DataFrame:
    """Distinct non-stop words of each other author, and how many the baseline also uses:
    ``author_id, own, shared``."""
    vocab = _author_counts(spark, data_dir).select("author_id", "word")
    base = vocab.where(F.col("author_id") == baseline).select("word", F.lit(1).alias("_in_base"))
    others = vocab.where(F.col("author_id") != baseline)
    return (
        others.join(base, on="word", how="left")
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("own"), F.count("_in_base").alias("shared"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CONTENT_SQL = CORPUS_SQL + """,
content AS (SELECT * FROM tokens WHERE NOT EXISTS (SELECT 1 FROM stop WHERE stop.word = tokens.word)),
counts AS (SELECT word, count(*) AS n FROM content GROUP BY word),
authored AS (
  SELECT w.author_id, c.word FROM content c JOIN works w ON w.work_id = c.work_id WHERE w.author_id IS NOT NULL
),
author_counts AS (SELECT author_id, word, count(*) AS n FROM authored GROUP BY author_id, word)
"""

CORPUS_WORD_COUNTS_SQL = "WITH " + _CONTENT_SQL + "SELECT word, n FROM counts"

TOP_WORDS_SQL = "WITH " + _CONTENT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 10"""

FREQUENT_WORDS_SQL = "WITH " + _CONTENT_SQL + """
SELECT word, n, CAST(row_number() OVER (ORDER BY n, word) AS INTEGER) AS position FROM counts WHERE n > 600"""

CLOUD_WEIGHTS_SQL = "WITH " + _CONTENT_SQL + """,
top AS (SELECT word, n FROM counts WHERE n >= 3 ORDER BY n DESC, word LIMIT 100)
SELECT word, n, n / max(n) OVER () AS weight FROM top"""

AUTHOR_WORD_COUNTS_SQL = "WITH " + _CONTENT_SQL + "SELECT author_id, word, n FROM author_counts"

AUTHOR_WORD_SHARES_SQL = "WITH " + _CONTENT_SQL + """
SELECT author_id, word, n, n / sum(n) OVER (PARTITION BY author_id) AS proportion FROM author_counts"""

AUTHOR_TOP_WORDS_SQL = "WITH " + _CONTENT_SQL + """
SELECT author_id, word, n, CAST(rank() OVER (PARTITION BY author_id ORDER BY n DESC) AS INTEGER) AS rank
FROM author_counts QUALIFY rank() OVER (PARTITION BY author_id ORDER BY n DESC) <= 10"""

SHARED_VOCABULARY_SQL = "WITH " + _CONTENT_SQL + """
SELECT a.author_id, count(*) AS own, count(b.word) AS shared
FROM author_counts a LEFT JOIN (SELECT word FROM author_counts WHERE author_id = 500) b ON a.word = b.word
WHERE a.author_id <> 500 GROUP BY a.author_id"""

COMMON_TOP_WORDS_SQL = "WITH " + _CONTENT_SQL + """,
top AS (
  SELECT author_id, word, n FROM author_counts
  QUALIFY rank() OVER (PARTITION BY author_id ORDER BY n DESC) <= 10
)
SELECT ta.word, ta.n AS n_a, tb.n AS n_b
FROM top ta JOIN top tb ON ta.word = tb.word
WHERE ta.author_id = 500 AND tb.author_id = 10000011"""

COMPARE_AUTHOR_FREQUENCIES_SQL = "WITH " + _CONTENT_SQL + """,
cleaned AS (SELECT author_id, regexp_extract(word, '[a-z'']+') AS w FROM authored),
cleaned2 AS (SELECT author_id, CASE WHEN w = '' THEN NULL ELSE w END AS word FROM cleaned),
shares AS (
  SELECT author_id, word, count(*) / sum(count(*)) OVER (PARTITION BY author_id) AS proportion
  FROM cleaned2 GROUP BY author_id, word
),
others AS (SELECT unnest([10000011, 10000013]) AS author_id),
vocab AS (
  SELECT DISTINCT word FROM shares WHERE author_id = 500 OR author_id IN (SELECT author_id FROM others)
)
SELECT v.word, o.author_id, s.proportion, b.proportion AS baseline_proportion,
       abs(b.proportion - s.proportion) AS abs_diff
FROM vocab v CROSS JOIN others o
LEFT JOIN shares s ON s.author_id = o.author_id AND s.word IS NOT DISTINCT FROM v.word
LEFT JOIN shares b ON b.author_id = 500 AND b.word IS NOT DISTINCT FROM v.word"""
