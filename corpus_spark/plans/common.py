"""Job steps shared by the corpus analyses: clean lines, tokens, word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_spark.functions import patterns
from corpus_spark.functions.text import normalize_word
from corpus_spark.operators.lines import annotate, clean_lines
from corpus_spark.operators.tokenize import tokenize_words
from corpus_spark.session import bounded_broadcast
from corpus_spark.sources import tables


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines ``(work_id, pos, text)`` of the stored raw deliveries."""
    return clean_lines(tables.text_lines(spark, data_dir))


def annotated_lines_of(spark: SparkSession, data_dir: str, heading: str = patterns.HEADING) -> DataFrame:
    """Clean lines with ``linenumber`` and ``chapter``."""
    return annotate(lines_of(spark, data_dir), heading=heading)


def word_tokens(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Word occurrences of clean lines, keeping the given line columns."""
    return tokenize_words(lines, "text", keep=keep)


def stop_word_list(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words of every list, trimmed and lower-cased, ready to broadcast."""
    return stop_words.select(normalize_word("word").alias("word")).where(F.col("word") != "").distinct()


def stop_list_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_broadcast(stop_word_list(tables.stop_words(spark, data_dir)))


def drop_stop_words(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Tokens whose word is not on the stop list (anti join on ``word``)."""
    return tokens.join(stop, on="word", how="left_anti")


def keep_stop_words(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Tokens whose word is on the stop list (semi join on ``word``)."""
    return tokens.join(stop, on="word", how="left_semi")


def work_authors(works: DataFrame) -> DataFrame:
    """``(work_id, author_id)`` of catalogued works with a known author."""
    return works.where(F.col("author_id").isNotNull()).select("work_id", "author_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Fragments of the reference queries used to test the jobs against an independent engine.
# Tables are registered as views under their own names.


def _sql_text(s: str) -> str:
    return s.replace("'", "''")


WORD_SQL = _sql_text(patterns.WORD_PLAIN)
SENTENCE_BREAK_SQL = _sql_text(patterns.SENTENCE_BREAK)

CLEAN_LINES_SQL = """clean AS (
  SELECT work_id, pos, text, fetched_at FROM text_lines
  WHERE work_id IS NOT NULL AND pos IS NOT NULL AND fetched_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY work_id, pos ORDER BY fetched_at DESC) = 1
)"""

ANNOTATED_LINES_SQL = """annotated AS (
  SELECT work_id, pos, text,
         row_number() OVER w AS linenumber,
         CAST(sum(CASE WHEN regexp_matches(text, '(?i)^chapter [0-9ivxlc]') THEN 1 ELSE 0 END) OVER w AS BIGINT)
           AS chapter
  FROM clean
  WINDOW w AS (PARTITION BY work_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

TOKENS_SQL = f"""tokens AS (
  SELECT work_id, linenumber, chapter,
         CAST(unnest(range(len(w))) AS INTEGER) AS word_index, unnest(w) AS word
  FROM (SELECT *, regexp_extract_all(lower(text), '{WORD_SQL}') AS w FROM annotated)
)"""

STOP_SQL = """stop AS (
  SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE lower(trim(word)) <> ''
)"""

LEXICON_SQL = """lexicon AS (
  SELECT DISTINCT lexicon, lower(trim(word)) AS word, lower(sentiment) AS sentiment, value
  FROM lexicon_entries WHERE lower(trim(word)) <> ''
)"""

# Clean lines, line and chapter numbers, word tokens, stop list and lexicon as one WITH list.
CORPUS_SQL = ",\n".join([CLEAN_LINES_SQL, ANNOTATED_LINES_SQL, TOKENS_SQL, STOP_SQL, LEXICON_SQL])
