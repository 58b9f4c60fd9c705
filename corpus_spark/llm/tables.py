"""Readers for the tables of documents, pages, labels and vectors, and removal of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_spark.session import bounded_broadcast

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder, with its declared columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed_rows(docs: DataFrame) -> DataFrame:
    """All columns in one struct ``row``, next to the ``doc_id`` and ``text_hash`` (64 bits) that tell
    documents apart. So names that a caller's table happens to use can't clash with any others."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).withColumns({"doc_id": F.col("row.doc_id"), "text_hash": F.xxhash64("row.text")})


def same_document(removed: DataFrame) -> tuple[DataFrame, Column]:
    """``removed`` (``doc_id`` and ``text_hash``) for a join with packed rows, and the condition.
    Null ids are equal to each other."""
    other = removed.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return bounded_broadcast(other), F.expr("doc_id <=> _id AND text_hash = _hash")


def without_documents(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents that are not in ``removed`` (``doc_id`` and ``text_hash``, the 64-bit hash of
    the text). Null ids are equal to each other. All columns are kept, whatever their names."""
    return packed_rows(docs).join(*same_document(removed), "left_anti").select("row.*")
