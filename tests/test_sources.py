"""Table readers, line splitting and table writing."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from corpus_spark.operators.lines import text_to_lines
from corpus_spark.plans import corpus, matrix
from corpus_spark.session import new_output_dir
from corpus_spark.sources import tables
from corpus_spark.sources.output import write_table
from tests.tables import at, write_tables


def test_readers_use_declared_schemas(spark, sf001):
    for name, schema in tables.SCHEMAS.items():
        df = tables.read_table(spark, sf001, name)
        assert df.schema == schema, name


def test_text_to_lines_keeps_blank_lines(spark):
    # Made-up titles: a subtitle after CR LF, a blank piece, a bare CR kept, and a NULL title.
    df = spark.createDataFrame(
        [(1, "Main\r\nSub title"), (2, "A\n\nB\r"), (3, None)], "work_id long, title string"
    )
    got = sorted(tuple(r) for r in text_to_lines(df, "title", keep=["work_id"]).collect())
    assert got == [(1, 1, "Main"), (1, 2, "Sub title"), (2, 1, "A"), (2, 2, ""), (2, 3, "B\r")]


def test_write_table_never_reuses_a_folder(spark):
    df = spark.createDataFrame([(1, "x")], "a long, b string")
    first = new_output_dir(spark, "written")
    back = write_table(df, "written", first)
    assert [tuple(r) for r in back.collect()] == [(1, "x")]
    with pytest.raises(AnalysisException):
        write_table(df, "written", first)


def test_jobs_write_their_tables_to_a_given_path(spark, tmp_path):
    lines = [(1, 1, "Chapter 1", at(0)), (1, 2, "the cat sat", at(0))]
    folder = write_tables(spark, text_lines=lines, stop_words=[("the", "plain")], term_counts=[(1, "cat", 2)])
    jobs = [corpus.annotate_lines, corpus.tokenize_corpus, corpus.remove_stop_words, matrix.chapter_word_counts]
    for job in jobs:
        path = str(tmp_path / job.__name__)
        assert sorted(job(spark, folder, path=path).collect()) == sorted(spark.read.parquet(path).collect()) != []
    matrix.load_term_matrix(spark, folder, path=str(tmp_path / "stored"))
    assert spark.read.parquet(str(tmp_path / "stored" / "matrix")).first().counts == [2]
