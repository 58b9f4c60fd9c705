"""Readers for the corpus tables, each with its declared schema.

Every reader takes the folder that holds the tables (``<folder>/<name>.parquet``) and returns a
lazy DataFrame, so column pruning and filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_LINES = T.StructType(
    [
        T.StructField("work_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

WORKS = T.StructType(
    [
        T.StructField("work_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("subjects", T.ArrayType(T.StringType())),
        T.StructField("rights", T.StringType()),
        T.StructField("has_text", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

AUTHORS = T.StructType(
    [
        T.StructField("author_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("death_year", T.IntegerType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
    ]
)

STOP_WORDS = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("lexicon", T.StringType())]
)

LEXICON_ENTRIES = T.StructType(
    [
        T.StructField("lexicon", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)

TERM_COUNTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

TOPIC_TERMS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("topic", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("beta", T.DoubleType()),
    ]
)

DOC_TOPICS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("topic", T.IntegerType()),
        T.StructField("gamma", T.DoubleType()),
    ]
)

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "works": WORKS,
    "authors": AUTHORS,
    "stop_words": STOP_WORDS,
    "lexicon_entries": LEXICON_ENTRIES,
    "term_counts": TERM_COUNTS,
    "topic_terms": TOPIC_TERMS,
    "doc_topics": DOC_TOPICS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "works")


def authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "authors")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def lexicon_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon_entries")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_counts")


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_terms")


def doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_topics")
