"""Word lists and sentiment lexicons as small join tables keyed by ``word``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_spark.functions.text import normalize_word
from corpus_spark.session import bounded_broadcast

# The lexicon names of the sentiment table: a score per word, two polarity labels, ten
# emotion labels, and six labels for financial text.
SCORED = "scored"
POLAR = "polar"
EMOTIVE = "emotive"
FISCAL = "fiscal"
ALL_LEXICONS = [SCORED, POLAR, EMOTIVE, FISCAL]
LABEL_LEXICONS = [POLAR, EMOTIVE, FISCAL]
POLARITY_LABELS = ["positive", "negative"]


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Canonical lexicon rows ``(lexicon, word, sentiment, value)``.

    Words are trimmed and lower-cased, labels lower-cased, repeated rows collapse, and entries
    whose word is empty after trimming are dropped.
    """
    return (
        entries.select(
            "lexicon",
            normalize_word("word").alias("word"),
            F.lower("sentiment").alias("sentiment"),
            F.col("value").cast("int").alias("value"),
        )
        .where(F.col("word") != "")
        .distinct()
    )


def normalize_stop_entries(stop_words: DataFrame) -> DataFrame:
    """Canonical stop-list rows ``(word, lexicon)``: trimmed, lower-cased, distinct."""
    return stop_words.select(normalize_word("word").alias("word"), "lexicon").distinct()


def extend_stop_entries(stop: DataFrame, words: Sequence[str], tag: str = "custom") -> DataFrame:
    """Add ``(word, tag)`` rows for extra domain words to a canonical stop list."""
    spark = stop.sparkSession
    extra = spark.createDataFrame([(w.lower(), tag) for w in words], "word string, lexicon string")
    return stop.unionByName(extra).distinct()


def label_pairs(entries: DataFrame, lexicon: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``(word, sentiment)`` pairs of one label lexicon, optionally only some labels."""
    df = entries.where(F.col("lexicon") == lexicon).where(F.col("sentiment").isNotNull())
    if labels is not None:
        df = df.where(F.col("sentiment").isin(list(labels)))
    return bounded_broadcast(df.select("word", "sentiment").distinct())


def score_pairs(entries: DataFrame, lexicon: str = SCORED) -> DataFrame:
    """Distinct ``(word, value)`` pairs of a score lexicon."""
    df = entries.where((F.col("lexicon") == lexicon) & F.col("value").isNotNull())
    return bounded_broadcast(df.select("word", "value").distinct())


def word_flags(entries: DataFrame) -> DataFrame:
    """One row per listed word with its membership and polarity across the lexicons.

    Columns: ``word``, ``in_<lexicon>`` for every lexicon, ``polar_positive``,
    ``polar_negative``, ``emotive_positive``, ``emotive_negative`` and ``score`` (the sum of
    the word's distinct scores, NULL if unscored).
    Joining tokens to this table never duplicates a token.
    """
    pairs = entries.select("lexicon", "word", "sentiment", "value").distinct()
    score_rows = pairs.where((F.col("lexicon") == SCORED) & F.col("value").isNotNull()).select(
        "word", "value"
    ).distinct()
    scores = score_rows.groupBy("word").agg(F.sum("value").cast("bigint").alias("score"))
    flags = pairs.groupBy("word").agg(
        *[F.max((F.col("lexicon") == name).cast("int")).cast("boolean").alias(f"in_{name}") for name in ALL_LEXICONS],
        *[
            F.max(((F.col("lexicon") == name) & (F.col("sentiment") == label)).cast("int"))
            .cast("boolean")
            .alias(f"{name}_{label}")
            for name in (POLAR, EMOTIVE)
            for label in POLARITY_LABELS
        ],
    )
    return bounded_broadcast(flags.join(scores, on="word", how="left"))
