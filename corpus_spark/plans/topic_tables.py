"""Analyses of stored topic-model output: top terms, log ratios, box statistics, classification.

``topic_terms`` holds ``(model, topic, term, beta)`` and ``doc_topics`` holds ``(model, document,
topic, gamma)``; chapter documents are keyed ``<title>_<chapter>``. Every function here also
accepts the beta and gamma tables made by :mod:`corpus_spark.operators.topics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_spark.operators.ranking import group_quantiles, number_in_order, top_n_with_ties
from corpus_spark.sources import tables

# Number of top terms shown per topic of each stored model.
TOP_TERMS = {"news": 10, "chapters": 5}
CHAPTER_MODEL = "chapters"
NEWS_MODEL = "news"
# Join keys over which the titles of one topic are spread.
TITLE_SHARES = 32


# ---------------------------------------------------------------- DataFrame-level analyses


def split_keys(gamma: DataFrame, document: str = "document") -> DataFrame:
    """Split ``<title>_<chapter>`` keys at the last ``_`` into ``title`` and integer ``chapter``.

    The title keeps any earlier ``_``; a chapter part that is not an integer gives NULL, and a
    key without ``_`` is all title.
    """
    doc = F.col(document)
    has_sep = doc.contains("_")
    title = F.when(has_sep, F.regexp_extract(doc, r"(?s)^(.*)_", 1)).otherwise(doc)
    tail = F.regexp_extract(doc, r"_([^_]*)$", 1)
    chapter = F.when(has_sep & tail.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(tail).try_cast("bigint"))
    rest = [c for c in gamma.columns if c not in (document, "model")]
    return gamma.select(title.alias("title"), chapter.alias("chapter"), *rest)


def top_terms(beta: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Terms whose beta ranks within ``n`` of their topic, ties kept, with ``rank``.

    The limit is a literal, so Spark keeps only the top rows of each group in every task
    before the shuffle instead of gathering a topic's whole vocabulary.
    """
    return top_n_with_ties(beta, keys, "beta", n, rank_name="rank")


def log_ratio(beta: DataFrame, a: int = 1, b: int = 2, above: float = 0.001) -> DataFrame:
    """``log2(beta_b / beta_a)`` for terms where either beta is above a threshold:
    ``term, topic1, topic2, log_ratio``."""
    wide = beta.where(F.col("topic").isin([a, b])).groupBy("term").pivot("topic", [a, b]).agg(F.first("beta"))
    ta, tb = F.col(str(a)), F.col(str(b))
    kept = wide.where((ta > above) | (tb > above))
    ratio = F.when((ta > 0) & (tb > 0), F.log2(tb / ta))
    return kept.select("term", ta.alias("topic1"), tb.alias("topic2"), ratio.alias("log_ratio"))


def box_stats(gamma: DataFrame, group: list[str], value: str = "gamma") -> DataFrame:
    """Quartiles (linear interpolation), whiskers and outlier count per group.

    Whiskers are the most extreme values within 1.5 interquartile ranges of the quartiles.
    """
    quart = group_quantiles(gamma, group, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    inside = (F.col(value) >= lo) & (F.col(value) <= hi)
    joined = gamma.join(quart, on=group, how="inner")
    return joined.groupBy(*group, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col(value))).alias("whisker_low"),
        F.max(F.when(inside, F.col(value))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("bigint").alias("n_outliers"),
    )


def classify(split: DataFrame) -> DataFrame:
    """Rows holding the largest gamma of their (title, chapter), ties kept."""
    best = F.max("gamma").over(Window.partitionBy("title", "chapter"))
    return split.withColumn("_best", best).where(F.col("gamma") == F.col("_best")).select(
        "title", "chapter", "topic", "gamma"
    )


def consensus(classified: DataFrame) -> DataFrame:
    """The topic(s) that win the most chapters of each title: ``consensus, topic``."""
    counts = classified.groupBy("title", "topic").agg(F.count(F.lit(1)).alias("n"))
    return top_n_with_ties(counts, ["title"], "n", 1).select(F.col("title").alias("consensus"), "topic")


def misclassified(classified: DataFrame, consensus_topics: DataFrame) -> DataFrame:
    """Chapters whose dominant topic is the consensus topic of another title.

    There are only a few topics, so the titles of each are dealt over ``TITLE_SHARES`` join keys.
    """
    share = F.pmod(F.xxhash64("consensus"), F.lit(TITLE_SHARES)).cast("int").alias("_share")
    shares = F.explode(F.sequence(F.lit(0), F.lit(TITLE_SHARES - 1))).alias("_share")
    return classified.select("*", shares).join(consensus_topics.select("*", share), on=["topic", "_share"]).where(
        F.col("title") != F.col("consensus")
    ).select("title", "chapter", "topic", "gamma", "consensus")


def agreement(classified: DataFrame, consensus_topics: DataFrame) -> DataFrame:
    """Per title: classified chapters, chapters agreeing with a consensus topic, and the share."""
    own = consensus_topics.select(F.col("consensus").alias("title"), "topic", F.lit(True).alias("_agrees"))
    flagged = classified.join(own, on=["title", "topic"], how="left")
    agg = flagged.groupBy("title").agg(
        F.count_distinct("chapter").alias("chapters"),
        F.count_distinct(F.when(F.col("_agrees"), F.col("chapter"))).alias("agreeing"),
    )
    return agg.select("title", "chapters", "agreeing", F.try_divide(F.col("agreeing"), F.col("chapters")).cast("double").alias("share"))


# ---------------------------------------------------------------- jobs over the stored tables


def _beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.topic_terms(spark, data_dir).distinct()


def _chapter_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_keys(tables.doc_topics(spark, data_dir).where(F.col("model") == CHAPTER_MODEL))


def top_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable terms per topic of each stored model, ties kept:
    ``model, topic, term, beta, rank``."""
    beta = _beta(spark, data_dir)
    parts = [
        top_terms(beta.where(F.col("model") == model), ["model", "topic"], n).select(
            "model", "topic", "term", "beta", "rank"
        )
        for model, n in TOP_TERMS.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def topic_terms_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most probable terms numbered within each topic, the most probable last, so that a term
    of several topics has its own place in each: ``model, topic, term, beta, position``."""
    place = F.row_number().over(Window.partitionBy("model", "topic").orderBy("beta", "term"))
    return top_topic_terms(spark, data_dir).select("model", "topic", "term", "beta", place.alias("position"))


def topic_log_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that differ between the two news topics: ``term, topic1, topic2, log_ratio``."""
    return log_ratio(_beta(spark, data_dir).where(F.col("model") == NEWS_MODEL))


def split_document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chapter keys split into title and chapter: ``title, chapter, topic, gamma``."""
    return _chapter_gamma(spark, data_dir).select("title", "chapter", "topic", "gamma")


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of chapter topic shares per title and topic, with the title order:
    ``title, topic, q1, median, q3, whisker_low, whisker_high, n_outliers, position``."""
    gamma = _chapter_gamma(spark, data_dir)
    stats = box_stats(gamma, ["title", "topic"])
    means = gamma.groupBy("title").agg(F.avg(F.col("gamma") * F.col("topic")).alias("_m"))
    order = number_in_order(means, ["_m", "title"], "position").drop("_m")
    return stats.join(order, on="title", how="inner").select(
        "title", "topic", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers", "position"
    )


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant topic of each stored chapter, ties kept: ``title, chapter, topic, gamma``."""
    return classify(_chapter_gamma(spark, data_dir))


def consensus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic winning the most chapters of each title, ties kept: ``consensus, topic``."""
    return consensus(classify(_chapter_gamma(spark, data_dir)))


def misclassified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapters assigned to another title's consensus topic:
    ``title, chapter, topic, gamma, consensus``."""
    classified = classify(_chapter_gamma(spark, data_dir))
    return misclassified(classified, consensus(classified))


def consensus_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, chapters agreeing with its consensus topic: ``title, chapters, agreeing, share``."""
    classified = classify(_chapter_gamma(spark, data_dir))
    return agreement(classified, consensus(classified))


def top_documents_per_topic(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The documents most associated with each topic of each model, ties kept:
    ``model, topic, document, gamma, rank``."""
    gamma = tables.doc_topics(spark, data_dir)
    return top_n_with_ties(gamma, ["model", "topic"], "gamma", n, rank_name="rank").select(
        "model", "topic", "document", "gamma", "rank"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SPLIT_SQL = r"""WITH split AS (
  SELECT CASE WHEN contains(document, '_') THEN regexp_extract(document, '(?s)^(.*)_', 1) ELSE document END AS title,
         CASE WHEN contains(document, '_') AND regexp_matches(regexp_extract(document, '_([^_]*)$', 1), '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(trim(regexp_extract(document, '_([^_]*)$', 1)) AS BIGINT) END AS chapter,
         topic, gamma
  FROM doc_topics WHERE model = 'chapters'
),
classified AS (
  SELECT title, chapter, topic, gamma FROM split
  QUALIFY gamma = max(gamma) OVER (PARTITION BY title, chapter)
),
consensus AS (
  SELECT title AS consensus, topic FROM (SELECT title, topic, count(*) AS n FROM classified GROUP BY ALL)
  QUALIFY rank() OVER (PARTITION BY title ORDER BY n DESC) = 1
)
"""

TOP_TOPIC_TERMS_SQL = r"""
SELECT model, topic, term, beta, CAST(rank() OVER (PARTITION BY model, topic ORDER BY beta DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM topic_terms WHERE model IN ('news', 'chapters'))
QUALIFY rank() OVER (PARTITION BY model, topic ORDER BY beta DESC) <= CASE model WHEN 'news' THEN 10 ELSE 5 END"""

TOPIC_TERMS_IN_ORDER_SQL = f"""
SELECT model, topic, term, beta, CAST(row_number() OVER (PARTITION BY model, topic ORDER BY beta, term) AS INTEGER) AS position
FROM ({TOP_TOPIC_TERMS_SQL})"""

TOPIC_LOG_RATIO_SQL = r"""
WITH w AS (
  SELECT term, max(beta) FILTER (WHERE topic = 1) AS topic1, max(beta) FILTER (WHERE topic = 2) AS topic2
  FROM (SELECT DISTINCT * FROM topic_terms WHERE model = 'news') GROUP BY term
)
SELECT term, topic1, topic2, CASE WHEN topic1 > 0 AND topic2 > 0 THEN log2(topic2 / topic1) END AS log_ratio
FROM w WHERE topic1 > 0.001 OR topic2 > 0.001"""

SPLIT_DOCUMENT_KEYS_SQL = _SPLIT_SQL + "SELECT title, chapter, topic, gamma FROM split"

TOPIC_DISTRIBUTION_SQL = _SPLIT_SQL + r""",
q AS (
  SELECT title, topic, quantile_cont(gamma, 0.25) AS q1, quantile_cont(gamma, 0.5) AS median,
         quantile_cont(gamma, 0.75) AS q3
  FROM split GROUP BY title, topic
),
b AS (
  SELECT s.title, s.topic, q.q1, q.median, q.q3,
         min(gamma) FILTER (WHERE gamma BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
         max(gamma) FILTER (WHERE gamma BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
         count(*) FILTER (WHERE NOT (gamma BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS n_outliers
  FROM split s JOIN q USING (title, topic) GROUP BY ALL
),
p AS (
  SELECT title, CAST(row_number() OVER (ORDER BY avg(gamma * topic), title) AS INTEGER) AS position
  FROM split GROUP BY title
)
SELECT title, topic, q1, median, q3, whisker_low, whisker_high, n_outliers, position FROM b JOIN p USING (title)"""

CLASSIFY_DOCUMENTS_SQL = _SPLIT_SQL + "SELECT title, chapter, topic, gamma FROM classified"

CONSENSUS_TOPICS_SQL = _SPLIT_SQL + "SELECT consensus, topic FROM consensus"

MISCLASSIFIED_DOCUMENTS_SQL = _SPLIT_SQL + r"""
SELECT c.title, c.chapter, c.topic, c.gamma, k.consensus FROM classified c JOIN consensus k USING (topic)
WHERE c.title <> k.consensus"""

CONSENSUS_AGREEMENT_SQL = _SPLIT_SQL + r"""
SELECT c.title, count(DISTINCT c.chapter) AS chapters,
       count(DISTINCT c.chapter) FILTER (WHERE k.topic IS NOT NULL) AS agreeing,
       count(DISTINCT c.chapter) FILTER (WHERE k.topic IS NOT NULL) / count(DISTINCT c.chapter) AS share
FROM classified c LEFT JOIN consensus k ON k.consensus = c.title AND k.topic = c.topic GROUP BY c.title"""

TOP_DOCUMENTS_PER_TOPIC_SQL = r"""
SELECT model, topic, document, gamma, CAST(rank() OVER (PARTITION BY model, topic ORDER BY gamma DESC) AS INTEGER) AS rank
FROM doc_topics QUALIFY rank() OVER (PARTITION BY model, topic ORDER BY gamma DESC) <= 5"""
