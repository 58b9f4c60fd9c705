"""Approximate corpus statistics with stated error bounds, from mergeable per-task summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_spark.operators.lines import annotate
from corpus_spark.operators.sketches import distinct_counts, heavy_hitters, quantiles
from corpus_spark.plans.common import drop_stop_words, lines_of, stop_list_of, word_tokens

# Heavy hitters: report words above 0.15% of all non-stop occurrences with counts that fall
# short by at most 0.05%, so every word above 0.2% is reported and none below 0.1% is.
REPORT_SHARE = 0.0015
ERROR_SHARE = 0.0005


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words (stop words kept) of each work, exact below 100:
    ``work_id, distinct_words``."""
    tokens = word_tokens(lines_of(spark, data_dir), keep=["work_id"])
    return distinct_counts(tokens, ["work_id"], "word", "distinct_words")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter non-stop words of the corpus with error-bounded counts: ``word, n_estimate``."""
    tokens = drop_stop_words(word_tokens(lines_of(spark, data_dir), keep=[]), stop_list_of(spark, data_dir))
    return heavy_hitters(tokens, "word", REPORT_SHARE, ERROR_SHARE).select(F.col("item").alias("word"), "n_estimate")


def approx_chapter_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of chapter length in words per work (exact for up to 100
    chapters): ``work_id, q1, median, q3``."""
    tokens = word_tokens(annotate(lines_of(spark, data_dir)), keep=["work_id", "chapter"])
    lengths = tokens.groupBy("work_id", "chapter").agg(F.count(F.lit(1)).alias("length"))
    q = quantiles(lengths, ["work_id"], "length", [0.25, 0.5, 0.75])
    return q.select(
        "work_id",
        F.col("_q")[0].cast("bigint").alias("q1"),
        F.col("_q")[1].cast("bigint").alias("median"),
        F.col("_q")[2].cast("bigint").alias("q3"),
    )
