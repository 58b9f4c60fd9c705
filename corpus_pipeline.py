"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the one before it kept, and the data folder. Its
result is written to shared storage and read again, so a lost executor costs one stage at most.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corpus_spark.llm.languages import without_known_language
from corpus_spark.llm.mixing import mix_sources
from corpus_spark.llm.near_duplicates import keep_one_of_each_class
from corpus_spark.llm.packing import pack_documents
from corpus_spark.llm.private_data import mask_private_data
from corpus_spark.llm.tables import read, without_documents
from corpus_spark.sources.output import write_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in a known language; empty ones and random characters go."""
    return without_documents(docs, without_known_language(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each_class(docs)


def masked_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_private_data(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Copies of the documents that bring the sources to their target weights, in random order."""
    return mix_sources(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of all documents, cut into pieces that fill training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("near_duplicates", one_of_near_duplicates),
    ("private_data", masked_private_data),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"stage_{name}")
    return docs
