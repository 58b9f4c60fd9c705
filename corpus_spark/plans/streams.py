"""Streaming jobs over the raw line deliveries, each run until the available input is processed.

Every job keeps its progress in a checkpoint folder, so running it again with the same
checkpoint after more files have arrived processes only the new files, and a job stopped at
any point resumes without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpus_spark.operators import lexicons as lx
from corpus_spark.plans.common import CORPUS_SQL, stop_list_of
from corpus_spark.plans.sentiment import SENTIMENT_ARC_SQL
from corpus_spark.session import new_output_dir
from corpus_spark.sources import tables
from corpus_spark.sources.ingest import current_lines
from corpus_spark.streaming import lines as st


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_output_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw deliveries into the clean line table: ``work_id, pos, text, fetched_at``."""
    table, checkpoint = _folders(spark, "streaming_line_ingest")
    st.run_line_ingest(spark, tables.table_path(data_dir, "text_lines"), table, checkpoint)
    return current_lines(spark, table)


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running non-stop word counts per work from the line stream: ``work_id, word, n``."""
    sink, checkpoint = _folders(spark, "streaming_word_counts")
    st.run_word_counts(spark, tables.table_path(data_dir, "text_lines"), stop_list_of(spark, data_dir), sink, checkpoint)
    return st.read_word_counts(spark, sink)


def streaming_sentiment_arc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 80-line polarity arc of every work from the line stream:
    ``work_id, index, negative, positive, sentiment``."""
    sink, checkpoint = _folders(spark, "streaming_sentiment_arc")
    flags = lx.word_flags(lx.normalize_entries(tables.lexicon_entries(spark, data_dir)))
    st.run_polarity_counts(spark, tables.table_path(data_dir, "text_lines"), flags, sink, checkpoint)
    return st.read_polarity_arc(spark, sink)


def hourly_fetch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and distinct works per UTC hour of fetch time, late rows included:
    ``window_start, rows, works``."""
    sink, checkpoint = _folders(spark, "hourly_fetch_volume")
    st.run_hourly_counts(spark, tables.table_path(data_dir, "text_lines"), sink, checkpoint)
    return st.read_hourly_counts(spark, sink)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# After every delivery is processed, each stream equals a batch query over the whole table.

STREAMING_LINE_INGEST_SQL = "WITH " + CORPUS_SQL + "\nSELECT work_id, pos, text, fetched_at FROM clean"

STREAMING_WORD_COUNTS_SQL = "WITH " + CORPUS_SQL + r"""
SELECT work_id, word, count(*) AS n FROM tokens
WHERE NOT EXISTS (SELECT 1 FROM stop WHERE stop.word = tokens.word) GROUP BY work_id, word"""

STREAMING_SENTIMENT_ARC_SQL = SENTIMENT_ARC_SQL

HOURLY_FETCH_VOLUME_SQL = r"""
SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMP) AS window_start, count(*) AS rows,
       count(DISTINCT work_id) AS works
FROM text_lines WHERE fetched_at IS NOT NULL GROUP BY 1"""
