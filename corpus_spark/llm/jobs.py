"""Jobs that apply each operator to its whole table; each takes the session and the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_spark.llm import fingerprints, languages, lexical_search, mixing, near_duplicates, packed_minhash, packing, quality, toxicity, url_rules, vector_search
from corpus_spark.llm import private_data as private
from corpus_spark.llm.tables import read
from corpus_spark.sources.output import write_table


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact kinds, and all spans.

    The proposed spans are written first, so the texts are read once.
    """
    proposed = private.propose_spans(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    proposed = write_table(proposed, "proposed_spans")
    found = private.with_private_spans(proposed, private.fit_classifier(proposed))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in private.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(private.spelled("base"), 256).alias("base_sha256"), private.spelled("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many documents it is linked to."""
    return near_duplicates.near_duplicate_classes(read(spark, data_dir, "documents")).select("doc_id", "class_id", "links")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mix of the documents, with large sources thinned out and small ones repeated."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 1,024 tokens."""
    return packing.piece_digests(packing.pack_documents(read(spark, data_dir, "documents")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    return quality.quality_of(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(read(spark, data_dir, "pages"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    return languages.languages_of_pages(read(spark, data_dir, "pages"), read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return vector_search.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.fingerprint_documents(read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fold."""
    return toxicity.toxicity_of(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep."""
    found = packed_minhash.near_copy_groups(read(spark, data_dir, "documents"))
    return found.withColumn("kept", F.expr("doc_id <=> component_id"))
