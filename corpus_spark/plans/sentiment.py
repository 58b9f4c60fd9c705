"""Lexicon-based sentiment: arcs over sections, chapters and works, and word contributions.

Every lexicon is a small table that is broadcast to the token scan, and each analysis counts
in a single aggregation: labels are turned into per-word flags (or joined as distinct
``(word, label)`` pairs where one row per label is wanted), so no second pass over the tokens
is needed to get a denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_spark.functions.text import words
from corpus_spark.operators import lexicons as lx
from corpus_spark.operators.contexts import neighbouring_words, words_in_context
from corpus_spark.operators.lines import annotate, number_lines, section_index
from corpus_spark.operators.ranking import top_n_with_ties
from corpus_spark.operators.scan import deal_by_block
from corpus_spark.plans.common import CORPUS_SQL, lines_of, word_tokens
from corpus_spark.session import bounded_broadcast, kept
from corpus_spark.sources import tables
from corpus_spark.sources.output import write_table

SECTION_LINES = 80
DEFAULT_WORK = 1000
# Words shown, or looked at, on either side of a word.
CONTEXT_WORDS = 5


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return lx.normalize_entries(tables.lexicon_entries(spark, data_dir))


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# ---------------------------------------------------------------- DataFrame-level analyses


def polarity_arc(tokens: DataFrame, pairs: DataFrame, by: list[str], size: int = SECTION_LINES) -> DataFrame:
    """Positive and negative matches and their difference per section of ``size`` lines.

    ``tokens`` carries ``linenumber`` and ``word``; ``pairs`` is ``(word, sentiment)``. A word
    with both labels counts for both. Sections without a match are absent.
    """
    matched = tokens.join(pairs, on="word", how="inner").withColumn("index", section_index(size=size))
    agg = matched.groupBy(*by, "index").agg(
        _count_if(F.col("sentiment") == "negative").alias("negative"),
        _count_if(F.col("sentiment") == "positive").alias("positive"),
    )
    return agg.withColumn("sentiment", F.col("positive") - F.col("negative"))


def score_arc(tokens: DataFrame, scores: DataFrame, by: list[str], size: int = SECTION_LINES) -> DataFrame:
    """Sum of the scores of matched words per section of ``size`` lines."""
    matched = tokens.join(scores, on="word", how="inner").withColumn("index", section_index(size=size))
    return matched.groupBy(*by, "index").agg(F.sum("value").cast("bigint").alias("sentiment"))


def comparison_weights_of(counts: DataFrame, max_words: int = 100) -> DataFrame:
    """Words most distinctive of one polarity label.

    ``counts`` is ``(word, sentiment, n)`` over the labels positive and negative. A word's rate
    under a label is its count over the label's total (0 without the label); it goes to the
    label whose rate most exceeds the mean of its two rates (ties go to negative), and that
    excess is its weight. The ``max_words`` heaviest words are kept, ties broken by word.
    """
    totals = counts.groupBy("sentiment").agg(F.sum("n").alias("_total"))
    # One row per label: a fixed, tiny table.
    rates = counts.join(F.broadcast(totals), on="sentiment").withColumn("_rate", F.col("n") / F.col("_total"))
    wide = rates.groupBy("word").agg(
        F.sum(F.when(F.col("sentiment") == "positive", F.col("_rate")).otherwise(0.0)).alias("_pos"),
        F.sum(F.when(F.col("sentiment") == "negative", F.col("_rate")).otherwise(0.0)).alias("_neg"),
    )
    mean = (F.col("_pos") + F.col("_neg")) / 2
    scored = wide.select(
        "word",
        F.when(F.col("_pos") - mean > F.col("_neg") - mean, F.lit("positive")).otherwise(F.lit("negative")).alias(
            "sentiment"
        ),
        F.greatest(F.col("_pos") - mean, F.col("_neg") - mean).alias("weight"),
    )
    return scored.orderBy(F.desc("weight"), F.asc("word")).limit(max_words)


def negative_chapter_ratios(tokens: DataFrame, flags: DataFrame) -> DataFrame:
    """Per (work, chapter): negative-word occurrences, all word occurrences and their ratio.

    Stop words stay in both counts. Chapter 0 (front matter) and chapters without a negative
    word are dropped.
    """
    joined = tokens.join(flags.select("word", "polar_negative"), on="word", how="left")
    agg = joined.groupBy("work_id", "chapter").agg(
        _count_if(F.col("polar_negative")).alias("negativewords"),
        F.count(F.lit(1)).alias("words"),
    )
    return (
        agg.where((F.col("chapter") != 0) & (F.col("negativewords") > 0))
        .withColumn("ratio", F.col("negativewords") / F.col("words"))
    )


# ---------------------------------------------------------------- jobs over the stored tables


def _numbered_tokens(spark: SparkSession, data_dir: str, work_id: int | None = None) -> DataFrame:
    lines = lines_of(spark, data_dir)
    if work_id is not None:
        lines = lines.where(F.col("work_id") == work_id)
    return word_tokens(number_lines(lines), keep=["work_id", "linenumber"])


def _chapter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_tokens(annotate(lines_of(spark, data_dir)), keep=["work_id", "linenumber", "chapter"])


def _work_word_counts(spark: SparkSession, data_dir: str, work_id: int | None = None) -> DataFrame:
    lines = lines_of(spark, data_dir)
    if work_id is not None:
        lines = lines.where(F.col("work_id") == work_id)
    tokens = word_tokens(lines, keep=["work_id"])
    return tokens.groupBy("work_id", "word").agg(F.count(F.lit(1)).alias("n"))


def sentiment_arc(spark: SparkSession, data_dir: str, size: int = SECTION_LINES) -> DataFrame:
    """Net polarity per 80-line section of each work:
    ``work_id, index, negative, positive, sentiment``."""
    pairs = lx.label_pairs(_lexicon(spark, data_dir), lx.POLAR, lx.POLARITY_LABELS)
    arc = polarity_arc(_numbered_tokens(spark, data_dir), pairs, ["work_id"], size)
    return arc.select("work_id", "index", "negative", "positive", "sentiment")


def scored_sentiment_arc(spark: SparkSession, data_dir: str, size: int = SECTION_LINES) -> DataFrame:
    """Sum of word scores per 80-line section of each work: ``work_id, index, sentiment``."""
    scores = lx.score_pairs(_lexicon(spark, data_dir))
    return score_arc(_numbered_tokens(spark, data_dir), scores, ["work_id"], size)


def compare_lexicon_arcs(
    spark: SparkSession, data_dir: str, work_id: int = DEFAULT_WORK, size: int = SECTION_LINES
) -> DataFrame:
    """One work's arc under the scored, polar and emotive lexicons as one long table:
    ``method, index, sentiment, negative, positive``.

    The three lexicons are folded into one flags row per word, so the work is tokenized once
    and one aggregation per section yields every method's numbers.
    """
    flags = lx.word_flags(_lexicon(spark, data_dir))
    tokens = _numbered_tokens(spark, data_dir, work_id).join(flags, on="word", how="inner")
    per_section = tokens.groupBy(section_index(size=size).alias("index")).agg(
        F.sum("score").cast("bigint").alias("scored_sum"),
        F.count("score").alias("scored_n"),
        *[
            _count_if(F.col(f"{name}_{label}")).alias(f"{name}_{label}")
            for name in (lx.POLAR, lx.EMOTIVE)
            for label in lx.POLARITY_LABELS
        ],
    )
    null = F.lit(None).cast("bigint")
    methods = [
        F.struct(F.lit(lx.SCORED).alias("method"), F.col("scored_sum").alias("sentiment"), null.alias("negative"),
                 null.alias("positive"), (F.col("scored_n") > 0).alias("_hit"))
    ] + [
        F.struct(
            F.lit(name).alias("method"),
            (F.col(f"{name}_positive") - F.col(f"{name}_negative")).alias("sentiment"),
            F.col(f"{name}_negative").alias("negative"),
            F.col(f"{name}_positive").alias("positive"),
            ((F.col(f"{name}_positive") + F.col(f"{name}_negative")) > 0).alias("_hit"),
        )
        for name in (lx.POLAR, lx.EMOTIVE)
    ]
    rows = per_section.select("index", F.inline(F.array(*methods)))
    return rows.where("_hit").select("method", "index", "sentiment", "negative", "positive")


def lexicon_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct positive and negative words of each label lexicon: ``lexicon, sentiment, n``."""
    lex = _lexicon(spark, data_dir).where(F.col("lexicon").isin(lx.LABEL_LEXICONS))
    counts = lex.groupBy("lexicon").agg(
        *[
            F.count_distinct(F.when(F.col("sentiment") == label, F.col("word"))).alias(label)
            for label in lx.POLARITY_LABELS
        ]
    )
    names = spark.createDataFrame([(n,) for n in lx.LABEL_LEXICONS], "lexicon string")
    full = names.join(counts, on="lexicon", how="left")
    long = full.unpivot(["lexicon"], lx.POLARITY_LABELS, "sentiment", "n")
    return long.select("lexicon", "sentiment", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def emotion_words(
    spark: SparkSession, data_dir: str, work_id: int = DEFAULT_WORK, lexicon: str = lx.EMOTIVE, label: str = "joy"
) -> DataFrame:
    """Words of one emotion label used in one work, with their counts: ``word, n``."""
    words = lx.label_pairs(_lexicon(spark, data_dir), lexicon, [label]).select("word")
    counts = _work_word_counts(spark, data_dir, work_id)
    return counts.join(words, on="word", how="left_semi").select("word", "n")


def sentiment_contributions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top words of each polarity label across the corpus, ties kept: ``sentiment, word, n``."""
    return _contributions(lines_of(spark, data_dir), _lexicon(spark, data_dir), n)


def _contributions(lines: DataFrame, lexicon: DataFrame, n: int = 10) -> DataFrame:
    counts = word_tokens(lines, keep=[]).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(lx.label_pairs(lexicon, lx.POLAR), on="word", how="inner")
    return top_n_with_ties(counts, ["sentiment"], "n", n).select("sentiment", "word", "n")


def contexts_of(lines: DataFrame, n: int = CONTEXT_WORDS) -> DataFrame:
    """Every word of clean lines with the words around it: ``word_index, word, before, after`` and the
    columns of the lines but their text and position. Contexts run on over line ends, blank lines
    and headings of their work."""
    near = neighbouring_words(lines.withColumn("words", words("text")).drop("text"), ["work_id"], "pos", n)
    return words_in_context(near.drop("pos"), n)


def sentiment_word_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of the words that contribute most to each polarity, with the five words on either
    side: ``sentiment, word, work_id, linenumber, word_index, before, after``.

    Reading them shows which listed words mean something else in this corpus, such as a title or a
    name, before their scores are trusted.
    """
    with kept(deal_by_block(lines_of(spark, data_dir), ["work_id"], "pos")) as lines:
        top = _contributions(lines, _lexicon(spark, data_dir)).where(F.col("sentiment").isin(lx.POLARITY_LABELS))
        top = bounded_broadcast(write_table(top.select("sentiment", "word"), "contributing_words"))
        found = contexts_of(number_lines(lines, keep_block=True)).join(top, "word").select(
            "sentiment", "word", "work_id", "linenumber", "word_index", F.array_join("before", " ").alias("before"), F.array_join("after", " ").alias("after")
        )
        return write_table(found, "word_contexts")


def doubtful_lexicon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose surroundings contradict their polarity label: ``word, sentiment, n,
    near_positive, near_negative, doubt``.

    Every use of a labelled word looks at the other labelled words within five words of it. If labels
    fell at random, a share p of those would be positive, as in the whole corpus. ``doubt`` is the
    distance from that in standard deviations, towards the opposite label; it is null where there
    is nothing to compare. A word with both labels has a row for each.
    """
    labels = lx.label_pairs(_lexicon(spark, data_dir), lx.POLAR, lx.POLARITY_LABELS)
    flags = [F.max((F.col("sentiment") == label).cast("int")).alias(label) for label in lx.POLARITY_LABELS]
    listed = bounded_broadcast(labels.groupBy("word").agg(*flags))
    with kept(deal_by_block(lines_of(spark, data_dir), ["work_id"], "pos")) as lines:
        matches = contexts_of(lines).join(listed.select("word"), "word")
        # Each use gives a row without a neighbour, which counts it, and one row for each neighbour. Labels
        # are looked up before the shuffle, which then carries sums by word instead of pairs of words.
        itself = F.array(F.lit(None).cast("string"))
        beside = matches.select("word", F.explode(F.concat(itself, "before", "after")).alias("neighbour"))
        beside = beside.join(listed.withColumnRenamed("word", "neighbour"), "neighbour", "left")
        near = [F.sum(F.when(F.col("neighbour") != F.col("word"), F.col(label))).alias(f"near_{label}") for label in lx.POLARITY_LABELS]
        counts = beside.groupBy("word").agg(_count_if(F.col("neighbour").isNull()).alias("n"), *near).join(labels, "word")
        counts = counts.select("word", "sentiment", "n", *[F.coalesce(f"near_{label}", F.lit(0)).cast("bigint").alias(f"near_{label}") for label in lx.POLARITY_LABELS])
        counts = write_table(counts, "neighbouring_labels")
    positive, both = counts.agg(F.sum("near_positive"), F.sum(F.col("near_positive") + F.col("near_negative"))).first()
    p = F.lit(positive / both if both else None).cast("double")
    m = F.col("near_positive") + F.col("near_negative")
    spread = F.sqrt(m * p * (1 - p))
    excess = F.try_divide(F.col("near_positive") - m * p, F.when(spread > 0, spread))
    return counts.withColumn("doubt", F.when(F.col("sentiment") == "negative", excess).otherwise(-excess))


def _corpus_word_counts_any(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = word_tokens(lines_of(spark, data_dir), keep=[])
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled word-by-polarity counts of every matched word: ``word, negative, positive``."""
    flags = lx.word_flags(_lexicon(spark, data_dir)).where(F.col("polar_positive") | F.col("polar_negative"))
    counts = _corpus_word_counts_any(spark, data_dir).join(flags, on="word", how="inner")
    return counts.select(
        "word",
        F.when(F.col("polar_negative"), F.col("n")).otherwise(0).cast("bigint").alias("negative"),
        F.when(F.col("polar_positive"), F.col("n")).otherwise(0).cast("bigint").alias("positive"),
    )


def comparison_weights(spark: SparkSession, data_dir: str, max_words: int = 100) -> DataFrame:
    """The words most distinctive of each polarity label: ``word, sentiment, weight``."""
    pairs = lx.label_pairs(_lexicon(spark, data_dir), lx.POLAR, lx.POLARITY_LABELS)
    counts = _corpus_word_counts_any(spark, data_dir).join(pairs, on="word", how="inner")
    return comparison_weights_of(counts, max_words)


def most_negative_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per work, the chapters with the highest share of negative words, ties kept:
    ``work_id, chapter, negativewords, words, ratio``."""
    flags = lx.word_flags(_lexicon(spark, data_dir))
    ratios = negative_chapter_ratios(_chapter_tokens(spark, data_dir), flags)
    best = F.max("ratio").over(Window.partitionBy("work_id"))
    return (
        ratios.withColumn("_best", best)
        .where(F.col("ratio") == F.col("_best"))
        .select("work_id", "chapter", "negativewords", "words", "ratio")
    )


def chapter_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net polarity of every chapter: ``work_id, chapter, positive, negative, sentiment, words``."""
    flags = lx.word_flags(_lexicon(spark, data_dir)).select("word", "polar_positive", "polar_negative")
    tokens = _chapter_tokens(spark, data_dir).join(flags, on="word", how="left")
    agg = tokens.groupBy("work_id", "chapter").agg(
        _count_if(F.col("polar_positive")).alias("positive"),
        _count_if(F.col("polar_negative")).alias("negative"),
        F.count(F.lit(1)).alias("words"),
    )
    return agg.select(
        "work_id", "chapter", "positive", "negative", (F.col("positive") - F.col("negative")).alias("sentiment"), "words"
    )


def emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each emotion label occurs in each work: ``work_id, sentiment, n, share``."""
    pairs = lx.label_pairs(_lexicon(spark, data_dir), lx.EMOTIVE)
    counts = _work_word_counts(spark, data_dir)
    totals = counts.groupBy("work_id").agg(F.sum("n").alias("_words"))
    labelled = counts.join(pairs, on="word", how="inner").groupBy("work_id", "sentiment").agg(
        F.sum("n").cast("bigint").alias("n")
    )
    return labelled.join(totals, on="work_id").select(
        "work_id", "sentiment", "n", (F.col("n") / F.col("_words")).alias("share")
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each work's word occurrences found in each lexicon:
    ``work_id, lexicon, matched, words, share``."""
    flags = lx.word_flags(_lexicon(spark, data_dir))
    counts = _work_word_counts(spark, data_dir).join(flags, on="word", how="left")
    agg = counts.groupBy("work_id").agg(
        F.sum("n").cast("bigint").alias("words"),
        *[
            F.sum(F.when(F.col(f"in_{name}"), F.col("n")).otherwise(0)).cast("bigint").alias(name)
            for name in lx.ALL_LEXICONS
        ],
    )
    long = agg.unpivot(["work_id", "words"], lx.ALL_LEXICONS, "lexicon", "matched")
    return long.select(
        "work_id", "lexicon", F.col("matched").cast("bigint").alias("matched"), "words",
        (F.col("matched") / F.col("words")).alias("share"),
    )


def lexicon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with both polarity labels, or several scores, in one lexicon:
    ``lexicon, word, labels, n_values``."""
    lex = _lexicon(spark, data_dir)
    agg = lex.groupBy("lexicon", "word").agg(
        F.array_sort(F.collect_set("sentiment")).alias("labels"),
        F.count_distinct("value").alias("n_values"),
    )
    both = F.array_contains("labels", "positive") & F.array_contains("labels", "negative")
    return agg.where(both | (F.col("n_values") > 1)).select("lexicon", "word", "labels", "n_values")


def sentiment_tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polarity-matched word occurrence with its label:
    ``work_id, linenumber, chapter, word_index, word, sentiment``."""
    pairs = lx.label_pairs(_lexicon(spark, data_dir), lx.POLAR)
    tokens = _chapter_tokens(spark, data_dir)
    return tokens.join(pairs, on="word", how="inner").select(
        "work_id", "linenumber", "chapter", "word_index", "word", "sentiment"
    )


def work_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per work: ``work_id, words, positive, negative, net, score``."""
    flags = lx.word_flags(_lexicon(spark, data_dir)).select("word", "polar_positive", "polar_negative", "score")
    counts = _work_word_counts(spark, data_dir).join(flags, on="word", how="left")
    agg = counts.groupBy("work_id").agg(
        F.sum("n").cast("bigint").alias("words"),
        F.sum(F.when(F.col("polar_positive"), F.col("n")).otherwise(0)).cast("bigint").alias("positive"),
        F.sum(F.when(F.col("polar_negative"), F.col("n")).otherwise(0)).cast("bigint").alias("negative"),
        F.sum(F.coalesce(F.col("score"), F.lit(0)) * F.col("n")).cast("bigint").alias("score"),
    )
    return agg.select(
        "work_id", "words", "positive", "negative", (F.col("positive") - F.col("negative")).alias("net"), "score"
    )


def normalize_lexicon(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the canonical lexicon entries, to ``path`` if given, and return the written table:
    ``lexicon, word, sentiment, value``."""
    return write_table(_lexicon(spark, data_dir), "lexicon", path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SENTIMENT_SQL = "WITH " + CORPUS_SQL + """,
polar AS (SELECT DISTINCT word, sentiment FROM lexicon WHERE lexicon = 'polar' AND sentiment IS NOT NULL),
scored AS (SELECT DISTINCT word, value FROM lexicon WHERE lexicon = 'scored' AND value IS NOT NULL),
pn AS (SELECT * FROM polar WHERE sentiment IN ('positive', 'negative'))
"""

SENTIMENT_ARC_SQL = _SENTIMENT_SQL + """
SELECT work_id, CAST(floor(linenumber / 80) AS BIGINT) AS index,
       CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT)
         AS sentiment
FROM tokens JOIN pn USING (word) GROUP BY ALL"""

SCORED_SENTIMENT_ARC_SQL = _SENTIMENT_SQL + """
SELECT work_id, CAST(floor(linenumber / 80) AS BIGINT) AS index, CAST(sum(value) AS BIGINT) AS sentiment
FROM tokens JOIN scored USING (word) GROUP BY ALL"""

COMPARE_LEXICON_ARCS_SQL = _SENTIMENT_SQL + """,
t AS (SELECT * FROM tokens WHERE work_id = 1000),
labelled AS (
  SELECT 'polar' AS method, t.linenumber, p.sentiment FROM t JOIN pn p USING (word)
  UNION ALL
  SELECT 'emotive', t.linenumber, e.sentiment FROM t JOIN (
    SELECT DISTINCT word, sentiment FROM lexicon WHERE lexicon = 'emotive' AND sentiment IN ('positive', 'negative')
  ) e USING (word)
)
SELECT 'scored' AS method, CAST(floor(linenumber / 80) AS BIGINT) AS index, CAST(sum(value) AS BIGINT) AS sentiment,
       CAST(NULL AS BIGINT) AS negative, CAST(NULL AS BIGINT) AS positive
FROM t JOIN scored USING (word) GROUP BY ALL
UNION ALL
SELECT method, CAST(floor(linenumber / 80) AS BIGINT) AS index,
       CAST(count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT),
       CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT),
       CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT)
FROM labelled GROUP BY ALL"""

NORMALIZE_LEXICON_SQL = _SENTIMENT_SQL + "SELECT lexicon, word, sentiment, CAST(value AS INTEGER) AS value FROM lexicon"

LEXICON_BALANCE_SQL = _SENTIMENT_SQL + """,
names AS (SELECT * FROM (VALUES ('polar'), ('emotive'), ('fiscal')) v(lexicon)),
labels AS (SELECT * FROM (VALUES ('positive'), ('negative')) v(sentiment))
SELECT n.lexicon, l.sentiment,
       CAST((SELECT count(DISTINCT word) FROM lexicon x WHERE x.lexicon = n.lexicon AND x.sentiment = l.sentiment)
            AS BIGINT) AS n
FROM names n, labels l"""

EMOTION_WORDS_SQL = _SENTIMENT_SQL + """
SELECT word, count(*) AS n FROM tokens
WHERE work_id = 1000 AND word IN (SELECT word FROM lexicon WHERE lexicon = 'emotive' AND sentiment = 'joy')
GROUP BY word"""

SENTIMENT_CONTRIBUTIONS_SQL = _SENTIMENT_SQL + """,
c AS (SELECT word, sentiment, count(*) AS n FROM tokens JOIN polar USING (word) GROUP BY ALL)
SELECT sentiment, word, n FROM c QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY n DESC) <= 10"""

# Every word with its place in the running text of its work.
_RUNNING_SQL = _SENTIMENT_SQL + """,
running AS (
  SELECT *, row_number() OVER (PARTITION BY work_id ORDER BY linenumber, word_index) AS place FROM tokens
)"""

SENTIMENT_WORD_CONTEXTS_SQL = _RUNNING_SQL + """,
c AS (SELECT word, sentiment, count(*) AS n FROM tokens JOIN polar USING (word) GROUP BY ALL),
top AS (
  SELECT sentiment, word FROM c WHERE sentiment IN ('positive', 'negative')
  QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY n DESC) <= 10
),
context AS (
  SELECT work_id, linenumber, word_index, word,
         list(word) OVER (PARTITION BY work_id ORDER BY place ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS b,
         list(word) OVER (PARTITION BY work_id ORDER BY place ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS a
  FROM running
)
SELECT sentiment, word, work_id, linenumber, word_index,
       coalesce(array_to_string(b, ' '), '') AS before, coalesce(array_to_string(a, ' '), '') AS after
FROM context JOIN top USING (word)"""

DOUBTFUL_LEXICON_LABELS_SQL = _RUNNING_SQL + """,
m AS (SELECT work_id, place, word, sentiment FROM running JOIN pn USING (word)),
n AS (SELECT word, sentiment, count(*) AS n FROM m GROUP BY ALL),
near AS (
  SELECT a.word, a.sentiment, b.sentiment AS label, count(*) AS times
  FROM m a JOIN m b ON a.work_id = b.work_id AND b.place BETWEEN a.place - 5 AND a.place + 5 AND a.word != b.word
  GROUP BY ALL
),
c AS (
  SELECT word, sentiment, n,
         CAST(coalesce(sum(times) FILTER (WHERE label = 'positive'), 0) AS BIGINT) AS near_positive,
         CAST(coalesce(sum(times) FILTER (WHERE label = 'negative'), 0) AS BIGINT) AS near_negative
  FROM n LEFT JOIN near USING (word, sentiment) GROUP BY ALL
),
p AS (SELECT sum(near_positive) / nullif(sum(near_positive + near_negative), 0) AS p FROM c),
d AS (
  SELECT c.*, (near_positive - (near_positive + near_negative) * p)
              / nullif(sqrt((near_positive + near_negative) * p * (1 - p)), 0) AS excess
  FROM c, p
)
SELECT word, sentiment, n, near_positive, near_negative, CASE sentiment WHEN 'negative' THEN excess ELSE -excess END AS doubt
FROM d"""

WORD_SENTIMENT_MATRIX_SQL = _SENTIMENT_SQL + """,
c AS (SELECT word, sentiment, count(*) AS n FROM tokens JOIN polar USING (word) GROUP BY ALL)
SELECT word, CAST(coalesce(sum(n) FILTER (WHERE sentiment = 'negative'), 0) AS BIGINT) AS negative,
       CAST(coalesce(sum(n) FILTER (WHERE sentiment = 'positive'), 0) AS BIGINT) AS positive
FROM c WHERE sentiment IN ('positive', 'negative') GROUP BY word"""

COMPARISON_WEIGHTS_SQL = _SENTIMENT_SQL + """,
c AS (SELECT word, sentiment, count(*) AS n FROM tokens JOIN pn USING (word) GROUP BY ALL),
r AS (SELECT word, sentiment, n / sum(n) OVER (PARTITION BY sentiment) AS rate FROM c),
w AS (
  SELECT word, coalesce(sum(rate) FILTER (WHERE sentiment = 'positive'), 0) AS pos,
         coalesce(sum(rate) FILTER (WHERE sentiment = 'negative'), 0) AS neg
  FROM r GROUP BY word
)
SELECT word, CASE WHEN pos > neg THEN 'positive' ELSE 'negative' END AS sentiment,
       greatest(pos - (pos + neg) / 2, neg - (pos + neg) / 2) AS weight
FROM w ORDER BY weight DESC, word LIMIT 100"""

MOST_NEGATIVE_CHAPTERS_SQL = _SENTIMENT_SQL + """,
neg AS (SELECT DISTINCT word FROM polar WHERE sentiment = 'negative'),
c AS (
  SELECT work_id, chapter, count(*) FILTER (WHERE neg.word IS NOT NULL) AS negativewords, count(*) AS words
  FROM tokens LEFT JOIN neg USING (word) GROUP BY ALL
)
SELECT work_id, chapter, negativewords, words, negativewords / words AS ratio FROM c
WHERE chapter <> 0 AND negativewords > 0
QUALIFY negativewords / words = max(negativewords / words) OVER (PARTITION BY work_id)"""

CHAPTER_SENTIMENT_SQL = _SENTIMENT_SQL + """,
f AS (
  SELECT word, bool_or(sentiment = 'positive') AS p, bool_or(sentiment = 'negative') AS n FROM polar GROUP BY word
)
SELECT work_id, chapter, count(*) FILTER (WHERE f.p) AS positive, count(*) FILTER (WHERE f.n) AS negative,
       count(*) FILTER (WHERE f.p) - count(*) FILTER (WHERE f.n) AS sentiment, count(*) AS words
FROM tokens LEFT JOIN f USING (word) GROUP BY ALL"""

EMOTION_PROFILE_SQL = _SENTIMENT_SQL + """,
e AS (SELECT DISTINCT word, sentiment FROM lexicon WHERE lexicon = 'emotive' AND sentiment IS NOT NULL),
totals AS (SELECT work_id, count(*) AS words FROM tokens GROUP BY work_id),
c AS (SELECT work_id, sentiment, count(*) AS n FROM tokens JOIN e USING (word) GROUP BY ALL)
SELECT work_id, sentiment, n, n / words AS share FROM c JOIN totals USING (work_id)"""

LEXICON_COVERAGE_SQL = _SENTIMENT_SQL + """,
names AS (SELECT * FROM (VALUES ('scored'), ('polar'), ('emotive'), ('fiscal')) v(lexicon)),
members AS (SELECT DISTINCT lexicon, word FROM lexicon),
totals AS (SELECT work_id, count(*) AS words FROM tokens GROUP BY work_id),
m AS (SELECT work_id, lexicon, count(*) AS matched FROM tokens JOIN members USING (word) GROUP BY ALL)
SELECT t.work_id, n.lexicon, CAST(coalesce(m.matched, 0) AS BIGINT) AS matched, t.words,
       coalesce(m.matched, 0) / t.words AS share
FROM totals t CROSS JOIN names n LEFT JOIN m ON m.work_id = t.work_id AND m.lexicon = n.lexicon"""

LEXICON_CONFLICTS_SQL = _SENTIMENT_SQL + """,
g AS (
  SELECT lexicon, word,
         list_sort(coalesce(list(DISTINCT sentiment) FILTER (WHERE sentiment IS NOT NULL), [])) AS labels,
         count(DISTINCT value) AS n_values
  FROM lexicon GROUP BY lexicon, word
)
SELECT lexicon, word, labels, n_values FROM g
WHERE (list_contains(labels, 'positive') AND list_contains(labels, 'negative')) OR n_values > 1"""

SENTIMENT_TAGGED_TOKENS_SQL = _SENTIMENT_SQL + """
SELECT work_id, linenumber, chapter, word_index, word, sentiment FROM tokens JOIN polar USING (word)"""

WORK_SENTIMENT_SUMMARY_SQL = _SENTIMENT_SQL + """,
f AS (
  SELECT word, bool_or(sentiment = 'positive') AS p, bool_or(sentiment = 'negative') AS n FROM polar GROUP BY word
),
s AS (SELECT word, sum(value) AS score FROM scored GROUP BY word)
SELECT work_id, count(*) AS words, count(*) FILTER (WHERE f.p) AS positive, count(*) FILTER (WHERE f.n) AS negative,
       count(*) FILTER (WHERE f.p) - count(*) FILTER (WHERE f.n) AS net, CAST(coalesce(sum(s.score), 0) AS BIGINT) AS score
FROM tokens LEFT JOIN f USING (word) LEFT JOIN s USING (word) GROUP BY work_id"""
