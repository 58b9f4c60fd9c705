"""Corpus preparation and inspection: loading, annotating, tokenizing, selecting and profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_spark.functions import patterns
from corpus_spark.functions.text import is_blank, is_heading, matches
from corpus_spark.operators import lexicons as lx
from corpus_spark.operators.lines import latest_versions, text_to_lines
from corpus_spark.operators.tokenize import chapter_piece_counts, regex_pieces, sentence_lengths, sentences
from corpus_spark.plans.common import (
    CORPUS_SQL,
    SENTENCE_BREAK_SQL,
    annotated_lines_of,
    drop_stop_words,
    lines_of,
    stop_list_of,
    word_tokens,
)
from corpus_spark.session import bounded_broadcast, new_output_dir
from corpus_spark.sources import tables
from corpus_spark.sources.ingest import ingest_lines
from corpus_spark.sources.output import write_table

BASELINE_AUTHOR = 500


def ingest_text_lines(spark: SparkSession, data_dir: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Load the raw deliveries into a clean line table (latest fetch per position) and return it:
    ``work_id, pos, text, fetched_at``. Rows without keys go to a quarantine table."""
    table = table or new_output_dir(spark, "clean_lines")
    quarantine = quarantine or new_output_dir(spark, "line_quarantine")
    return ingest_lines(tables.text_lines(spark, data_dir), table, quarantine)


def annotate_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write and return the annotated line table: ``work_id, pos, linenumber, chapter, text``."""
    annotated = annotated_lines_of(spark, data_dir).select("work_id", "pos", "linenumber", "chapter", "text")
    return write_table(annotated, "annotated_lines", path)


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_tokens(annotated_lines_of(spark, data_dir), keep=["work_id", "linenumber", "chapter"])


def tokenize_corpus(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write and return the token table: ``work_id, linenumber, chapter, word_index, word``."""
    return write_table(_tokens(spark, data_dir), "tokens", path)


def remove_stop_words(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write and return the token table without stop words (same columns as the token table)."""
    kept = drop_stop_words(_tokens(spark, data_dir), stop_list_of(spark, data_dir))
    return write_table(kept.select("work_id", "linenumber", "chapter", "word_index", "word"), "content_tokens", path)


def words_per_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences, stop words included, of each chapter: ``work_id, chapter, words``."""
    return _tokens(spark, data_dir).groupBy("work_id", "chapter").agg(F.count(F.lit(1)).alias("words"))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-work profile before analysis:
    ``work_id, lines, blank_lines, chapters, words, distinct_words, stop_share``."""
    lines = lines_of(spark, data_dir)
    # The largest running chapter number of a work is its number of heading lines.
    line_stats = lines.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(is_blank("text").cast("bigint")).alias("blank_lines"),
        F.sum(is_heading("text").cast("bigint")).alias("chapters"),
    )
    stop = stop_list_of(spark, data_dir).withColumn("_stop", F.lit(1))
    per_word = (
        word_tokens(lines, keep=["work_id"])
        .groupBy("work_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(stop, on="word", how="left")
    )
    word_stats = per_word.groupBy("work_id").agg(
        F.sum("n").alias("words"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.sum(F.when(F.col("_stop").isNotNull(), F.col("n")).otherwise(0)).alias("_stops"),
    )
    return line_stats.join(word_stats, on="work_id", how="left").select(
        "work_id",
        "lines",
        "blank_lines",
        "chapters",
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
        F.try_divide(F.col("_stops"), F.col("words")).cast("double").alias("stop_share"),
    )


def chapter_heading_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict, loose and indented heading lines per work: ``work_id, strict, loose, indented``."""
    lines = lines_of(spark, data_dir)
    return lines.groupBy("work_id").agg(
        F.sum(matches("text", patterns.HEADING).cast("bigint")).alias("strict"),
        F.sum(matches("text", patterns.HEADING_LOOSE).cast("bigint")).alias("loose"),
        F.sum(matches("text", patterns.HEADING_INDENTED).cast("bigint")).alias("indented"),
    )


def conflicting_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered with at least two distinct texts (NULL counts as a text):
    ``work_id, pos, versions, deliveries, first_fetch, last_fetch``."""
    raw = tables.text_lines(spark, data_dir).where(F.col("work_id").isNotNull() & F.col("pos").isNotNull())
    per_text = raw.groupBy("work_id", "pos", "text").agg(
        F.count(F.lit(1)).alias("_n"), F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
    )
    agg = per_text.groupBy("work_id", "pos").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").alias("deliveries"),
        F.min("_first").alias("first_fetch"),
        F.max("_last").alias("last_fetch"),
    )
    return agg.where(F.col("versions") >= 2)


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of each work in reading order: ``work_id, sentence_index, sentence``."""
    return sentences(lines_of(spark, data_dir))


def sentence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence count and mean length in characters per work: ``work_id, sentences, mean_chars``."""
    lengths = sentence_lengths(lines_of(spark, data_dir))
    return lengths.groupBy("work_id").agg(F.count(F.lit(1)).alias("sentences"), F.avg("chars").alias("mean_chars"))


def nth_sentence(spark: SparkSession, data_dir: str, work_ids: Sequence[int] | None = None, i: int = 2) -> DataFrame:
    """The i-th sentence (1-based) of the chosen works, all works by default: ``work_id, sentence``."""
    lines = lines_of(spark, data_dir)
    if work_ids is not None:
        lines = lines.where(F.col("work_id").isin([int(w) for w in work_ids]))
    return sentences(lines).where(F.col("sentence_index") == i).select("work_id", "sentence")


def chapter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of each work's text after cutting on the chapter pattern: ``work_id, chapters``."""
    return chapter_piece_counts(lines_of(spark, data_dir))


def chapter_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of each work's text cut on the chapter pattern, in reading order:
    ``work_id, piece_index, piece``."""
    return regex_pieces(lines_of(spark, data_dir))


def corpus_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct works of the line table with catalog title and clean line count:
    ``work_id, title, lines``."""
    counts = lines_of(spark, data_dir).groupBy("work_id").agg(F.count(F.lit(1)).alias("lines"))
    titles = tables.works(spark, data_dir).select("work_id", "title")
    return counts.join(bounded_broadcast(titles), on="work_id", how="left").select("work_id", "title", "lines")


def select_works_by_id(spark: SparkSession, data_dir: str, work_ids: Sequence[int] | None = None) -> DataFrame:
    """Clean lines of the listed works (work 1000 by default): ``work_id, pos, text``.

    The id filter is applied to the raw deliveries, so it reaches the parquet scan.
    """
    ids = [int(w) for w in (work_ids if work_ids is not None else [1000])]
    raw = tables.text_lines(spark, data_dir).where(F.col("work_id").isin(ids))
    return latest_versions(raw).select("work_id", "pos", "text")


def select_works_by_title(spark: SparkSession, data_dir: str, titles: Sequence[str] | None = None) -> DataFrame:
    """Clean lines of every work whose exact catalog title is listed, with the title:
    ``work_id, pos, title, text``. Without a list, the baseline author's titles are used."""
    works = tables.works(spark, data_dir)
    if titles is not None:
        catalog = works.where(F.col("title").isin(list(titles)))
    else:
        catalog = works.join(works.where(F.col("author_id") == BASELINE_AUTHOR).select("title"), on="title", how="left_semi")
    chosen = bounded_broadcast(catalog.select("work_id", "title"))
    raw = tables.text_lines(spark, data_dir).join(chosen.select("work_id"), on="work_id", how="left_semi")
    lines = latest_versions(raw).select("work_id", "pos", "text")
    return lines.join(chosen, on="work_id", how="inner").select("work_id", "pos", "title", "text")


def split_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog title as numbered lines (main title, subtitle): ``work_id, line, text``."""
    works = tables.works(spark, data_dir).select("work_id", "title")
    return text_to_lines(works, "title", keep=["work_id"])


def normalize_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical stop-list entries: ``word, lexicon``."""
    return lx.normalize_stop_entries(tables.stop_words(spark, data_dir))


def extend_stop_words(spark: SparkSession, data_dir: str, words: Sequence[str] = ("miss",), tag: str = "custom") -> DataFrame:
    """Canonical stop list plus domain words under a custom tag: ``word, lexicon``."""
    return lx.extend_stop_entries(normalize_stop_words(spark, data_dir), words, tag)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CORPUS_WITH = "WITH " + CORPUS_SQL + "\n"

INGEST_TEXT_LINES_SQL = _CORPUS_WITH + "SELECT work_id, pos, text, fetched_at FROM clean"

ANNOTATE_LINES_SQL = _CORPUS_WITH + "SELECT work_id, pos, linenumber, chapter, text FROM annotated"

TOKENIZE_CORPUS_SQL = _CORPUS_WITH + "SELECT work_id, linenumber, chapter, word_index, word FROM tokens"

REMOVE_STOP_WORDS_SQL = _CORPUS_WITH + r"""
SELECT work_id, linenumber, chapter, word_index, word FROM tokens
WHERE NOT EXISTS (SELECT 1 FROM stop WHERE stop.word = tokens.word)"""

WORDS_PER_CHAPTER_SQL = _CORPUS_WITH + "SELECT work_id, chapter, count(*) AS words FROM tokens GROUP BY ALL"

CORPUS_PROFILE_SQL = _CORPUS_WITH + r""",
l AS (
  SELECT work_id, count(*) AS lines,
         CAST(count(*) FILTER (WHERE text IS NULL OR regexp_matches(text, '^\s*$')) AS BIGINT) AS blank_lines,
         max(chapter) AS chapters
  FROM annotated GROUP BY work_id
),
w AS (
  SELECT work_id, count(*) AS words, count(DISTINCT word) AS distinct_words,
         count(*) FILTER (WHERE word IN (SELECT word FROM stop)) AS stops
  FROM tokens GROUP BY work_id
)
SELECT l.work_id, l.lines, l.blank_lines, l.chapters, coalesce(w.words, 0) AS words,
       coalesce(w.distinct_words, 0) AS distinct_words,
       CASE WHEN coalesce(w.words, 0) = 0 THEN NULL ELSE w.stops / w.words END AS stop_share
FROM l LEFT JOIN w USING (work_id)"""

CHAPTER_HEADING_CHECK_SQL = _CORPUS_WITH + r"""
SELECT work_id,
       count(*) FILTER (WHERE regexp_matches(text, '(?i)^chapter [0-9ivxlc]')) AS strict,
       count(*) FILTER (WHERE regexp_matches(text, '(?i)^chapter ')) AS loose,
       count(*) FILTER (WHERE regexp_matches(text, '(?i)^\s+chapter ')) AS indented
FROM clean GROUP BY work_id"""

CONFLICTING_LINE_VERSIONS_SQL = r"""
SELECT work_id, pos, count(DISTINCT coalesce(text, chr(0) || 'null')) AS versions, count(*) AS deliveries,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM text_lines WHERE work_id IS NOT NULL AND pos IS NOT NULL
GROUP BY work_id, pos HAVING count(DISTINCT coalesce(text, chr(0) || 'null')) >= 2"""

CORPUS_WORKS_SQL = _CORPUS_WITH + r"""
SELECT c.work_id, w.title, count(*) AS lines FROM clean c LEFT JOIN works w USING (work_id) GROUP BY c.work_id, w.title"""

SELECT_WORKS_BY_ID_SQL = _CORPUS_WITH + "SELECT work_id, pos, text FROM clean WHERE work_id IN (1000)"

SELECT_WORKS_BY_TITLE_SQL = _CORPUS_WITH + r"""
SELECT c.work_id, c.pos, w.title, c.text FROM clean c JOIN works w USING (work_id)
WHERE w.title IN (SELECT title FROM works WHERE author_id = 500 AND title IS NOT NULL)"""

SPLIT_TITLE_LINES_SQL = r"""
SELECT work_id, CAST(unnest(range(1, len(p) + 1)) AS INTEGER) AS line, unnest(p) AS text
FROM (SELECT work_id, string_split(replace(title, chr(13) || chr(10), chr(10)), chr(10)) AS p
      FROM works WHERE title IS NOT NULL)"""

NORMALIZE_STOP_WORDS_SQL = "SELECT DISTINCT lower(trim(word)) AS word, lexicon FROM stop_words"

EXTEND_STOP_WORDS_SQL = r"""
SELECT DISTINCT lower(trim(word)) AS word, lexicon FROM stop_words
UNION SELECT 'miss', 'custom'"""

_JOINED_SQL = _CORPUS_WITH + rf""",
joined AS (
  SELECT work_id, string_agg(coalesce(text, ''), ' ' ORDER BY pos) AS t FROM clean GROUP BY work_id
),
cut AS (
  SELECT work_id,
         string_split(regexp_replace(t, '{SENTENCE_BREAK_SQL}', '\1' || chr(1) || '\2', 'g'), chr(1))
           AS pieces
  FROM joined
),
pieces AS (
  SELECT work_id, unnest(range(len(pieces))) AS k, unnest(pieces) AS piece FROM cut
),
sentences AS (
  SELECT work_id, k, lower(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS sentence FROM pieces
),
numbered AS (
  SELECT work_id, row_number() OVER (PARTITION BY work_id ORDER BY k) AS sentence_index, sentence
  FROM sentences WHERE sentence <> ''
)
"""

TOKENIZE_SENTENCES_SQL = _JOINED_SQL + "SELECT work_id, sentence_index, sentence FROM numbered"

SENTENCE_STATS_SQL = _JOINED_SQL + r"""
SELECT work_id, count(*) AS sentences, avg(length(sentence)) AS mean_chars FROM numbered GROUP BY work_id"""

NTH_SENTENCE_SQL = _JOINED_SQL + "SELECT work_id, sentence FROM numbered WHERE sentence_index = 2"

CHAPTER_COUNTS_SQL = _CORPUS_WITH + r""",
joined AS (
  SELECT work_id, string_agg(coalesce(text, ''), chr(10) ORDER BY pos) AS t FROM clean GROUP BY work_id
),
pieces AS (SELECT work_id, unnest(string_split_regex(t, 'Chapter|CHAPTER [0-9IVXLC]')) AS piece FROM joined)
SELECT work_id, count(*) AS chapters FROM pieces WHERE regexp_matches(piece, '\S') GROUP BY work_id"""

CHAPTER_PIECES_SQL = _CORPUS_WITH + r""",
joined AS (
  SELECT work_id, string_agg(coalesce(text, ''), chr(10) ORDER BY pos) AS t FROM clean GROUP BY work_id
),
pieces AS (
  SELECT work_id, unnest(range(len(p))) AS k, unnest(p) AS piece
  FROM (SELECT work_id, string_split_regex(t, 'Chapter|CHAPTER [0-9IVXLC]') AS p FROM joined)
)
SELECT work_id, row_number() OVER (PARTITION BY work_id ORDER BY k) AS piece_index, piece
FROM pieces WHERE regexp_matches(piece, '\S')"""
