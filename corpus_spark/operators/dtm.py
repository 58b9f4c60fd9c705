"""Sparse document-term matrices as DataFrames.

A matrix is stored as one row per document with ``term_ids`` (ascending) and ``counts`` arrays,
beside a vocabulary table ``(term, term_id)``. Term ids are dense (0..V-1) and assigned without
sorting the vocabulary in one task: each partition numbers its own terms, and per-partition
offsets (one row per partition) make the numbers global. The vocabulary is range-partitioned
in term order first, so a term's id is its rank in code-point order whatever the partitioning,
and the numbered vocabulary is checkpointed, so the ids stay fixed if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_spark.operators.ranking import number_in_order
from corpus_spark.session import bounded_broadcast


def positive_cells(df: DataFrame, doc: str, term: str, count: str) -> DataFrame:
    """Add up split cells and keep those with a positive total: ``(doc, term, count)``."""
    return (
        df.where(F.col(doc).isNotNull() & F.col(term).isNotNull())
        .groupBy(doc, term)
        .agg(F.sum(count).cast("bigint").alias(count))
        .where(F.col(count) > 0)
    )


def index_terms(terms: DataFrame, term: str = "term") -> DataFrame:
    """Give every distinct value of ``term`` a distinct id in 0..V-1: ``(term, term_id)``."""
    return number_in_order(terms.select(term).distinct(), [term], "term_id", start=0)


def cast_matrix(cells: DataFrame, vocabulary: DataFrame, doc: str, term: str, count: str) -> DataFrame:
    """One row per document: ``doc, term_ids, counts, n_terms, total`` (ids ascending)."""
    joined = cells.join(bounded_broadcast(vocabulary), on=term, how="inner")
    grouped = joined.groupBy(doc).agg(F.array_sort(F.collect_list(F.struct("term_id", count))).alias("_cells"))
    return grouped.select(
        doc,
        F.transform("_cells", lambda c: c["term_id"]).alias("term_ids"),
        F.transform("_cells", lambda c: c[count].cast("bigint")).alias("counts"),
        F.size("_cells").cast("int").alias("n_terms"),
        F.aggregate("_cells", F.lit(0).cast("bigint"), lambda acc, c: acc + c[count]).alias("total"),
    )


def tidy_matrix(matrix: DataFrame, vocabulary: DataFrame, doc: str, term: str = "term", count: str = "count") -> DataFrame:
    """The non-zero ``(doc, term, count)`` cells of a matrix."""
    cells = matrix.select(doc, F.explode(F.arrays_zip("term_ids", "counts")).alias("_c")).select(
        doc, F.col("_c.term_ids").alias("term_id"), F.col("_c.counts").alias(count)
    )
    return cells.join(bounded_broadcast(vocabulary), on="term_id", how="inner").select(doc, term, count)


def document_frequency(cells: DataFrame, term: str, doc: str, count: str) -> DataFrame:
    """Per term: ``doc_freq`` (documents with the term) and ``total`` count."""
    return cells.groupBy(term).agg(F.count(F.lit(1)).alias("doc_freq"), F.sum(count).cast("bigint").alias("total"))
