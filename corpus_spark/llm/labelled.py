"""Bounded training samples and fixed held-out folds for classifiers of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(modulus: int) -> Column:
    """The fold of a document, from its id alone: CRC-32 of the id as text, modulo ``modulus``."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(modulus))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, trains: Column, rows: int, most_bytes: int | None = None) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, chosen by a hash of the id.

    Only labels for which ``trains`` holds are read, so the others stay unseen. A document with
    conflicting labels counts with the larger one. With ``most_bytes``, longer texts are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & trains)
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    if most_bytes is not None:
        texts = texts.where(F.octet_length("text") <= most_bytes)
    return texts.join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows
