"""Likely misprints: rare words one letter away from a word that is far more common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_spark.plans.common import CLEAN_LINES_SQL, WORD_SQL, lines_of, word_tokens
from corpus_spark.session import bounded_broadcast
from corpus_spark.sources.output import write_table

# How many times more often the word that was probably meant must occur.
MORE_OFTEN = 100
PLAIN_WORD = r"^\p{L}{4,}+$"
# Words up to this length are compared by leaving out each letter, longer ones by their halves.
SHORT = 32


def _keys(word: str) -> str:
    """Hashes of which two words one letter apart share at least one.

    Short words that differ by one letter are equal once that letter is left out. In a long word the
    letter lies in one half, and the other half is equal; leaving out every letter of a word of 40,000
    would take gigabytes. Words of exactly ``SHORT`` letters get both, to meet their longer neighbours.
    """
    without = f"transform(sequence(1, length({word})), i -> xxhash64(concat(left({word}, i - 1), substring({word}, i + 1))))"
    halves = f"flatten(transform(array(length({word}) - 1, length({word})), n -> array(xxhash64(n, 'start', left({word}, n div 2)), xxhash64(n, 'end', right({word}, n div 2)))))"
    none = "cast(array() AS array<bigint>)"
    return f"array_distinct(concat(if(length({word}) <= {SHORT}, concat(array(xxhash64({word})), {without}), {none}), if(length({word}) >= {SHORT}, {halves}, {none})))"


def likely_misprints(counts: DataFrame, more_often: int = MORE_OFTEN) -> DataFrame:
    """Words with a far more common neighbour: ``word, n, suggestion, suggestion_n``.

    ``counts`` holds each ``word`` once with its occurrences ``n``. The suggestion is the most common
    word that differs by one letter added, dropped or replaced, and occurs at least ``more_often``
    times as often; ties go to the first in code-point order. Words meet on shared keys, so no word is
    compared with the whole vocabulary.
    """
    common = counts.where(F.col("n") >= more_often).select(F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"), F.explode(F.expr(_keys("word"))).alias("key"))
    met = counts.select("word", "n", F.explode(F.expr(_keys("word"))).alias("key")).join(common, on="key")
    apart = (F.col("suggestion_n") >= more_often * F.col("n")) & (F.levenshtein("word", "suggestion", 1) == 1)
    best = F.min(F.struct((-F.col("suggestion_n")).alias("order"), "suggestion", "suggestion_n")).alias("best")
    return met.where(apart).groupBy("word", "n").agg(best).select("word", "n", "best.suggestion", "best.suggestion_n")


def proofreading_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a likely misprint, with the word probably meant:
    ``work_id, pos, word_index, word, n, suggestion, suggestion_n``.

    Only words of four or more letters and nothing else take part. The word counts are written first,
    as they are needed on both sides of the comparison.
    """
    tokens = word_tokens(lines_of(spark, data_dir), keep=["work_id", "pos"]).where(F.col("word").rlike(PLAIN_WORD))
    counts = write_table(tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word_counts")
    misprints = write_table(likely_misprints(counts), "misprints")
    return tokens.join(bounded_broadcast(misprints), on="word").select("work_id", "pos", "word_index", "word", "n", "suggestion", "suggestion_n")


PROOFREADING_LIST_SQL = f"""WITH {CLEAN_LINES_SQL},
tokens AS (
  SELECT work_id, pos, CAST(unnest(range(len(w))) AS INTEGER) AS word_index, unnest(w) AS word
  FROM (SELECT work_id, pos, regexp_extract_all(lower(text), '{WORD_SQL}') AS w FROM clean)
),
counts AS (SELECT word, count(*) AS n FROM tokens WHERE regexp_full_match(word, '\\p{{L}}{{4,}}') GROUP BY word),
near AS (
  SELECT a.word, a.n, b.word AS suggestion, b.n AS suggestion_n
  FROM counts a JOIN counts b ON b.n >= 100 * a.n AND abs(length(a.word) - length(b.word)) <= 1
  WHERE len(list_filter(range(1, greatest(length(a.word), length(b.word)) + 1), lambda i:
    left(a.word, i - 1) = left(b.word, i - 1)
    AND substring(a.word, i + CAST(length(a.word) >= length(b.word) AS INTEGER)) = substring(b.word, i + CAST(length(b.word) >= length(a.word) AS INTEGER)))) > 0
),
best AS (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY word ORDER BY suggestion_n DESC, suggestion) = 1)
SELECT work_id, pos, word_index, word, n, suggestion, suggestion_n FROM tokens JOIN best USING (word)"""
