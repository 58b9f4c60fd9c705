"""Topic-model jobs: fit seeded LDA on stored counts or on chapter documents, and use the fits.

Fitting is an iterative job. Its input is written first (matrix and vocabulary), then
hash-partitioned by document and sorted. The number of partitions follows from the size of the
matrix and the cores of the session, so that one seed gives the same model on every run there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_spark.functions import patterns
from corpus_spark.operators.dtm import cast_matrix, index_terms
from corpus_spark.operators.topics import DEFAULT_SEED, TopicModel, fit_best_topics, fit_each, log_likelihoods, matrix_vectors
from corpus_spark.plans.common import annotated_lines_of, drop_stop_words, stop_list_of, word_tokens
from corpus_spark.plans.matrix import chapter_documents, chapter_matrix, chapter_word_counts_of, stored_cells, stored_matrix
from corpus_spark.plans.topic_tables import classify, consensus, misclassified
from corpus_spark.session import bounded_broadcast, kept, new_output_dir
from corpus_spark.sources import tables
from corpus_spark.sources.output import write_table

NEWS_TOPICS = 2
CHAPTER_TOPICS = 4
SCAN_TOPIC_COUNTS = (2, 3, 4, 5, 6)
# The works whose chapters are mixed and recovered, one for each topic.
RECOVERED_WORKS = (1000, 100000010, 100000028, 100000040)
# Starts of the fits among which the recovery jobs choose.
RECOVERY_SEEDS = tuple(range(DEFAULT_SEED, DEFAULT_SEED + 5))
# Cells of the matrix that a task of a fit has at least for each weight that it returns, if there are tasks enough.
CELLS_PER_WEIGHT = 4


def fit_partitions(cells: int, weights: int, least: int, most: int) -> int:
    """Over how many tasks the documents of a fit are spread. Each task returns ``weights`` sums in every
    iteration, so it should have several times as many cells of the matrix to work on."""
    return max(1, min(most, max(least, cells // (CELLS_PER_WEIGHT * max(1, weights)))))


def _in_order(matrix: DataFrame, vectors: DataFrame, doc: str, weights: int) -> DataFrame:
    spark = matrix.sparkSession
    cells = matrix.agg(F.sum("n_terms")).first()[0] or 0
    most = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    parts = fit_partitions(cells, weights, spark.sparkContext.defaultParallelism, most)
    return vectors.repartition(parts, doc).sortWithinPartitions(doc)


def fit_matrix(
    matrix: DataFrame, vocabulary: DataFrame, doc: str, k: int, seeds: Sequence[int] = (DEFAULT_SEED,)
) -> tuple[TopicModel, DataFrame]:
    """Fit LDA on a written matrix, from each seed, and keep the best fit; returns the model and the
    document vectors it saw."""
    terms = vocabulary.count()
    vectors = matrix_vectors(matrix, doc, terms)
    with kept(_in_order(matrix, vectors, doc, terms * k * len(seeds))) as documents:
        return fit_best_topics(documents, vocabulary, k, seeds), vectors


def _news_fit(
    spark: SparkSession, data_dir: str, min_doc_freq: int = 1, path: str | None = None
) -> tuple[TopicModel, DataFrame]:
    out = path or new_output_dir(spark, "news_topic_model")
    matrix, vocabulary = stored_matrix(spark, data_dir, f"{out}/input", min_doc_freq)
    model, vectors = fit_matrix(matrix, vocabulary, "doc_id", NEWS_TOPICS)
    model.save(out)
    return model, vectors


def _chapter_fit(
    spark: SparkSession,
    data_dir: str,
    min_doc_freq: int = 1,
    work_ids: Sequence[int] | None = None,
    path: str | None = None,
    seeds: Sequence[int] = (DEFAULT_SEED,),
) -> tuple[TopicModel, DataFrame]:
    out = path or new_output_dir(spark, "chapter_topic_model")
    matrix, vocabulary = chapter_matrix(spark, data_dir, f"{out}/input", min_doc_freq, work_ids)
    model, vectors = fit_matrix(matrix, vocabulary, "document", CHAPTER_TOPICS, seeds)
    model.save(out)
    return model, vectors


def news_topic_model(spark: SparkSession, data_dir: str, min_doc_freq: int = 1, path: str | None = None) -> DataFrame:
    """Fit two seeded topics on the stored counts; per-topic term probabilities:
    ``topic, term, beta``. The model and vocabulary are saved under ``path``. On very large
    vocabularies, ``min_doc_freq`` leaves out terms of fewer documents."""
    model, _ = _news_fit(spark, data_dir, min_doc_freq, path)
    return model.beta()


def news_document_topics(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Topic shares of every stored document under the two-topic model: ``doc_id, topic, gamma``.
    The model that :func:`news_topic_model` saved at ``model_path`` is used, or else a new one."""
    if model_path:
        return TopicModel.load(spark, model_path).gamma_of_counts(stored_cells(spark, data_dir), "doc_id", "term", "count")
    model, vectors = _news_fit(spark, data_dir)
    return model.gamma(vectors, "doc_id")


def chapter_topic_model(spark: SparkSession, data_dir: str, min_doc_freq: int = 1, path: str | None = None) -> DataFrame:
    """Fit four seeded topics on chapter documents; per-topic term probabilities:
    ``topic, term, beta``. The model and vocabulary are saved under ``path``. On very large
    vocabularies, ``min_doc_freq`` leaves out terms of fewer documents."""
    model, _ = _chapter_fit(spark, data_dir, min_doc_freq, path=path)
    return model.beta()


def chapter_document_topics(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Topic shares of every chapter document: ``document, topic, gamma``. The model that
    :func:`chapter_topic_model` saved at ``model_path`` is used, or else a new one."""
    if model_path:
        return TopicModel.load(spark, model_path).gamma_of_counts(chapter_word_counts_of(spark, data_dir), "document", "word", "n")
    model, vectors = _chapter_fit(spark, data_dir)
    return model.gamma(vectors, "document")


def _work_chapter_gamma(gamma: DataFrame) -> DataFrame:
    parts = F.split(F.col("document"), "_")
    return gamma.select(
        F.element_at(parts, 1).cast("bigint").alias("work_id"),
        F.element_at(parts, 2).cast("bigint").alias("chapter"),
        "topic",
        "gamma",
    )


def recover_books_from_chapters(
    spark: SparkSession, data_dir: str, work_ids: Sequence[int] | None = RECOVERED_WORKS
) -> DataFrame:
    """Split the chosen works (None: all) into chapter documents, fit four topics, give each chapter its dominant
    topic, and list the chapters whose topic is the consensus topic of another work:
    ``work_id, title, chapter, topic, gamma, consensus_work_id``."""
    model, vectors = _chapter_fit(spark, data_dir, work_ids=work_ids, seeds=RECOVERY_SEEDS)
    per_chapter = _work_chapter_gamma(model.gamma(vectors, "document")).withColumn(
        "title", F.col("work_id").cast("string")
    )
    classified = classify(per_chapter)
    flagged = misclassified(classified, consensus(classified))
    titles = tables.works(spark, data_dir).select("work_id", F.col("title").alias("catalog_title"))
    return (
        flagged.select(
            F.col("title").cast("bigint").alias("work_id"),
            "chapter",
            "topic",
            "gamma",
            F.col("consensus").cast("bigint").alias("consensus_work_id"),
        )
        .join(bounded_broadcast(titles), on="work_id", how="left")
        .select("work_id", F.col("catalog_title").alias("title"), "chapter", "topic", "gamma", "consensus_work_id")
    )


def adjusted_rand(labels: DataFrame, a: str, b: str) -> float:
    """Agreement of two groupings of the same rows beyond chance: 1 if they are equal, about 0 for
    unrelated ones, and 0 if one of them has a single group."""
    def pairs(n: str) -> Column:
        return F.sum(F.col(n).cast("double") * (F.col(n) - 1) / 2)

    cells = labels.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    both, rows = cells.agg(pairs("n"), F.sum("n")).first()
    in_a, in_b = (cells.groupBy(key).agg(F.sum("n").alias("n")).agg(pairs("n")).first()[0] for key in (a, b))
    if not rows or rows < 2:
        return 0.0
    expected = in_a * in_b / (rows * (rows - 1) / 2)
    most = (in_a + in_b) / 2
    return (both - expected) / (most - expected) if most != expected else 0.0


def planted_topic_recovery(spark: SparkSession, data_dir: str, work_ids: Sequence[int] | None = None) -> DataFrame:
    """How well four fitted topics recover the works (all, or the given ones) that chapters came from.

    Per work: classified chapters, the work's majority topic, chapters whose dominant topic is
    that topic, and their share (purity): ``work_id, chapters, topic, agreeing, purity, adjusted_rand``.
    One topic for everything would be pure, so the last column gives the agreement of topics and
    works over all chapters beyond chance, the same in every row.
    """
    model, vectors = _chapter_fit(spark, data_dir, work_ids=work_ids, seeds=RECOVERY_SEEDS)
    per_chapter = _work_chapter_gamma(model.gamma(vectors, "document")).withColumn(
        "title", F.col("work_id").cast("string")
    )
    classified = classify(per_chapter)
    one_topic = classified.groupBy("title", "chapter").agg(F.min("topic").alias("topic"))
    agreement = adjusted_rand(one_topic, "title", "topic")
    best = consensus(classified).groupBy("consensus").agg(F.min("topic").alias("topic"))
    per_work = classified.groupBy("title").agg(F.count_distinct("chapter").alias("chapters"))
    agree = (
        classified.join(best, (classified.title == best.consensus) & (classified.topic == best.topic), "inner")
        .groupBy(classified.title)
        .agg(F.count_distinct(classified.chapter).alias("agreeing"))
    )
    return (
        per_work.join(best.withColumnRenamed("consensus", "title"), on="title", how="left")
        .join(agree, on="title", how="left")
        .select(
            F.col("title").cast("bigint").alias("work_id"),
            "chapters",
            "topic",
            F.coalesce("agreeing", F.lit(0)).cast("bigint").alias("agreeing"),
            (F.coalesce("agreeing", F.lit(0)) / F.col("chapters")).alias("purity"),
            F.lit(agreement).alias("adjusted_rand"),
        )
    )


def topic_count_scan(spark: SparkSession, data_dir: str, counts: Sequence[int] = SCAN_TOPIC_COUNTS) -> DataFrame:
    """Fit chapter topic models for several topic counts and report fit quality to choose k:
    ``k, log_likelihood, log_perplexity``: the variational lower bound of the corpus
    log-likelihood (higher is better) and the per-token perplexity bound (lower is better)."""
    out = new_output_dir(spark, "topic_count_scan")
    matrix, vocabulary = chapter_matrix(spark, data_dir, f"{out}/input")
    tokens = matrix.agg(F.sum("total")).first()[0]
    terms = vocabulary.count()
    with kept(_in_order(matrix, matrix_vectors(matrix, "document", terms), "document", terms * sum(counts))) as documents:
        fits = fit_each(documents, vocabulary, [(int(k), DEFAULT_SEED) for k in counts])
        bounds = log_likelihoods(documents, [fit.model for fit in fits])
    rows = [(fit.k, bound, -bound / tokens if tokens else None) for fit, bound in zip(fits, bounds)]
    return spark.createDataFrame(rows, "k int, log_likelihood double, log_perplexity double")


def classify_new_chapters(spark: SparkSession, data_dir: str, new_share: float = 0.25) -> DataFrame:
    """Fit four chapter topics on the works catalogued first, save the model, load it back and
    give each chapter of the most recently added works (the last ``new_share`` by ``added_at``)
    its dominant topic, ties kept: ``document, topic, gamma``."""
    works = tables.works(spark, data_dir)
    cutoff = works.agg(F.percentile_approx("added_at", 1.0 - new_share).alias("c")).first().c
    new_ids = works.where(F.col("added_at") > F.lit(cutoff)).select("work_id")
    out = new_output_dir(spark, "new_chapter_model")
    # Written once, as both the known and the new chapters are taken from them.
    counts = write_table(chapter_counts_for(spark, data_dir), "counts", f"{out}/input/counts")
    old_counts = counts.join(new_ids, on="work_id", how="left_anti")
    new_counts = counts.join(new_ids, on="work_id", how="left_semi")

    vocabulary = write_table(index_terms(old_counts.select(F.col("word").alias("term"))), "vocabulary", f"{out}/input/vocabulary")
    cells = old_counts.select("document", F.col("word").alias("term"), "n")
    matrix = write_table(cast_matrix(cells, vocabulary, "document", "term", "n"), "matrix", f"{out}/input/matrix")
    model, _ = fit_matrix(matrix, vocabulary, "document", CHAPTER_TOPICS)
    model.save(out)

    gamma = TopicModel.load(spark, out).gamma_of_counts(new_counts, "document", "word", "n")
    best = F.max("gamma").over(Window.partitionBy("document"))
    return gamma.withColumn("_best", best).where(F.col("gamma") == F.col("_best")).select("document", "topic", "gamma")


def chapter_counts_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(work_id, document, word, n)`` chapter word counts, keeping the work id."""
    docs = chapter_documents(annotated_lines_of(spark, data_dir, heading=patterns.HEADING_LOOSE))
    kept = drop_stop_words(word_tokens(docs, keep=["work_id", "document"]), stop_list_of(spark, data_dir))
    return kept.groupBy("work_id", "document", "word").agg(F.count(F.lit(1)).alias("n"))
