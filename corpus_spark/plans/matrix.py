"""Document-term matrices: chapter word counts, stored counts, vocabularies and round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_spark.functions import patterns
from corpus_spark.operators.dtm import cast_matrix, document_frequency, index_terms, positive_cells, tidy_matrix
from corpus_spark.operators.lines import annotate, clean_lines
from corpus_spark.plans.common import CLEAN_LINES_SQL, STOP_SQL, WORD_SQL, drop_stop_words, stop_list_of, word_tokens
from corpus_spark.session import new_output_dir
from corpus_spark.sources import tables
from corpus_spark.sources.output import write_table


def chapter_documents(lines: DataFrame) -> DataFrame:
    """Lines of real chapters keyed as documents ``<work_id>_<chapter>``; front matter dropped.

    ``lines`` must carry ``chapter`` numbered with the loose heading rule.
    """
    return lines.where(F.col("chapter") > 0).select(
        F.concat_ws("_", F.col("work_id").cast("string"), F.col("chapter").cast("string")).alias("document"),
        "work_id",
        "chapter",
        "text",
    )


def chapter_word_counts_of(
    spark: SparkSession, data_dir: str, work_ids: Sequence[int] | None = None
) -> DataFrame:
    """``(document, word, n)`` non-stop word counts of every chapter document (not written), or of
    those of the listed works."""
    raw = tables.text_lines(spark, data_dir)
    if work_ids is not None:
        raw = raw.where(F.col("work_id").isin([int(w) for w in work_ids]))
    docs = chapter_documents(annotate(clean_lines(raw), heading=patterns.HEADING_LOOSE))
    kept = drop_stop_words(word_tokens(docs, keep=["document"]), stop_list_of(spark, data_dir))
    return kept.groupBy("document", "word").agg(F.count(F.lit(1)).alias("n"))


def chapter_word_counts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write and return the chapter word-count table: ``document, word, n``."""
    return write_table(chapter_word_counts_of(spark, data_dir), "chapter_word_counts", path)


def prune_terms(cells: DataFrame, doc: str, term: str, min_doc_freq: int) -> DataFrame:
    """Keep the cells of terms used by at least ``min_doc_freq`` documents.

    Topic models hold a vocabulary-by-topic matrix in every iteration, so pruning rare terms
    bounds that matrix on very large corpora. ``min_doc_freq <= 1`` keeps every term.
    """
    if min_doc_freq <= 1:
        return cells
    frequent = cells.groupBy(term).agg(F.count(F.lit(1)).alias("_df")).where(F.col("_df") >= min_doc_freq)
    return cells.join(frequent.select(term), on=term, how="left_semi")


def chapter_matrix(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    min_doc_freq: int = 1,
    work_ids: Sequence[int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The chapter document-term matrix and its vocabulary, both written under ``out``."""
    out = out or new_output_dir(spark, "chapter_matrix")
    counts = write_table(
        prune_terms(chapter_word_counts_of(spark, data_dir, work_ids), "document", "word", min_doc_freq),
        "chapter_word_counts",
        f"{out}/counts",
    )
    vocabulary = write_table(
        index_terms(counts.select(F.col("word").alias("term"))), "vocabulary", f"{out}/vocabulary"
    )
    cells = counts.select("document", F.col("word").alias("term"), F.col("n"))
    matrix = write_table(cast_matrix(cells, vocabulary, "document", "term", "n"), "matrix", f"{out}/matrix")
    return matrix, vocabulary


def chapter_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter documents as a sparse matrix: ``document, term_ids, counts, n_terms, total``.
    The vocabulary ``(term, term_id)`` is written beside it."""
    return chapter_matrix(spark, data_dir)[0]


def stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored long-form counts with split cells added up and non-positive cells dropped."""
    return positive_cells(tables.term_counts(spark, data_dir), "doc_id", "term", "count")


def stored_matrix(
    spark: SparkSession, data_dir: str, out: str | None = None, min_doc_freq: int = 1
) -> tuple[DataFrame, DataFrame]:
    """The stored counts as a sparse matrix and its vocabulary, both written under ``out``."""
    out = out or new_output_dir(spark, "stored_matrix")
    cells = prune_terms(stored_cells(spark, data_dir), "doc_id", "term", min_doc_freq)
    vocabulary = write_table(index_terms(cells.select("term")), "vocabulary", f"{out}/vocabulary")
    matrix = write_table(cast_matrix(cells, vocabulary, "doc_id", "term", "count"), "matrix", f"{out}/matrix")
    return matrix, vocabulary


def load_term_matrix(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stored counts as a sparse matrix: ``doc_id, term_ids, counts, n_terms, total``. It is written
    to ``matrix`` under ``path``, next to its ``vocabulary``."""
    return stored_matrix(spark, data_dir, path)[0]


def tidy_dtm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the stored matrix back to its non-zero cells: ``doc_id, term, count``."""
    matrix, vocabulary = stored_matrix(spark, data_dir)
    return tidy_matrix(matrix, vocabulary, "doc_id")


def dtm_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored matrix's vocabulary in column order: ``term, term_id, doc_freq``."""
    cells = stored_cells(spark, data_dir)
    vocabulary = index_terms(cells.select("term"))
    freq = document_frequency(cells, "term", "doc_id", "count")
    return vocabulary.join(freq, on="term", how="inner").select("term", "term_id", "doc_freq")


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and total count of each stored term:
    ``term, doc_freq, total, doc_share``."""
    cells = stored_cells(spark, data_dir)
    freq = document_frequency(cells, "term", "doc_id", "count")
    n_docs = cells.select(F.count_distinct("doc_id").alias("d")).first().d
    return freq.select("term", "doc_freq", "total", (F.col("doc_freq") / F.lit(n_docs)).alias("doc_share"))


def document_terms(spark: SparkSession, data_dir: str, doc_id: int | None = None) -> DataFrame:
    """All terms of one stored document, most frequent first: ``doc_id, term, count, rank``.

    Without an id, the document with the smallest id is shown.
    """
    raw = tables.term_counts(spark, data_dir)
    if doc_id is None:
        first = positive_cells(raw, "doc_id", "term", "count").agg(F.min("doc_id").alias("d")).first()
        doc_id = first.d if first is not None else None
    cells = positive_cells(raw.where(F.col("doc_id") == F.lit(doc_id).cast("bigint")), "doc_id", "term", "count")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("count"), F.asc("term")))
    return cells.select("doc_id", "term", "count", rank.cast("int").alias("rank"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CELLS_SQL = r"""WITH cells AS (
  SELECT doc_id, term, CAST(sum(count) AS BIGINT) AS count FROM term_counts
  GROUP BY doc_id, term HAVING sum(count) > 0
)
"""

TIDY_DTM_SQL = _CELLS_SQL + "SELECT doc_id, term, count FROM cells"

LOAD_TERM_MATRIX_SQL = _CELLS_SQL + r""",
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM (SELECT DISTINCT term FROM cells))
SELECT doc_id, list(term_id ORDER BY term_id) AS term_ids, list(count ORDER BY term_id) AS counts,
       CAST(count(*) AS INTEGER) AS n_terms, CAST(sum(count) AS BIGINT) AS total
FROM cells JOIN vocab USING (term) GROUP BY doc_id"""

DTM_VOCABULARY_SQL = _CELLS_SQL + r"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, doc_freq
FROM (SELECT term, count(*) AS doc_freq FROM cells GROUP BY term)"""

TERM_DOCUMENT_FREQUENCY_SQL = _CELLS_SQL + r"""
SELECT term, count(*) AS doc_freq, CAST(sum(count) AS BIGINT) AS total,
       count(*) / (SELECT count(DISTINCT doc_id) FROM cells) AS doc_share
FROM cells GROUP BY term"""

DOCUMENT_TERMS_SQL = _CELLS_SQL + r"""
SELECT doc_id, term, count, CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank
FROM cells WHERE doc_id = (SELECT min(doc_id) FROM cells)"""

CHAPTER_WORD_COUNTS_SQL = "WITH " + ",\n".join([CLEAN_LINES_SQL, STOP_SQL]) + rf""",
chaptered AS (
  SELECT work_id, pos, text,
         sum(CASE WHEN regexp_matches(text, '(?i)^chapter ') THEN 1 ELSE 0 END)
           OVER (PARTITION BY work_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chapter
  FROM clean
),
tok AS (
  SELECT CAST(work_id AS VARCHAR) || '_' || CAST(chapter AS VARCHAR) AS document,
         unnest(regexp_extract_all(lower(text), '{WORD_SQL}')) AS word
  FROM chaptered WHERE chapter > 0
)
SELECT document, word, count(*) AS n FROM tok
WHERE NOT EXISTS (SELECT 1 FROM stop WHERE stop.word = tok.word) GROUP BY document, word"""
