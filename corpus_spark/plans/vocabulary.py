"""Vocabulary of works: distinctive words, likely authors, word pairs and corrected counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_spark.functions.text import words
from corpus_spark.operators.lines import valid_line_rows
from corpus_spark.operators.ranking import top_n_with_ties
from corpus_spark.operators.scan import DEFAULT_BLOCK_BITS, DEFAULT_LEVELS, deal_by_block
from corpus_spark.operators.similarity import most_similar
from corpus_spark.plans.common import (
    CORPUS_SQL,
    WORD_SQL,
    drop_stop_words,
    lines_of,
    stop_list_of,
    word_tokens,
    work_authors,
)
from corpus_spark.session import bounded_broadcast, kept
from corpus_spark.sources import tables
from corpus_spark.sources.output import write_table

CHANGED_SINCE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- DataFrame-level analyses


def distinctive_words_of(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each work with the largest tf-idf, ties kept, from ``work_id, word, n``.

    A word that every work uses has a tf-idf of 0 and is left out. Values that differ by rounding
    alone are tied, so ranks compare the logarithm at twelve decimals.
    """
    totals = counts.groupBy("work_id").agg(F.sum("n").alias("_total"))
    all_works = totals.count()
    works = counts.groupBy("word").agg(F.count(F.lit(1)).alias("works")).where(F.col("works") < all_works)
    tf_idf = F.col("n") / F.col("_total") * F.ln(F.lit(all_works) / F.col("works"))
    scored = counts.join(works, on="word").join(totals, on="work_id").withColumn("tf_idf", tf_idf)
    ranked = top_n_with_ties(
        scored.withColumn("_weight", F.round(F.ln("tf_idf"), 12)), ["work_id"], "_weight", n, rank_name="rank"
    )
    return ranked.select("work_id", "word", "n", "works", "tf_idf", "rank")


def count_changes(deliveries: DataFrame, since: dt.datetime) -> DataFrame:
    """Word counts of each work that deliveries from ``since`` on have changed:
    ``work_id, word, n_before, n_after``.

    One aggregation finds both states of every line, so the deliveries are read and shuffled once.
    """
    version = F.struct("fetched_at", "text")
    early = F.col("fetched_at") < F.timestamp_micros(F.lit(int(since.timestamp() * 1_000_000)))
    lines = valid_line_rows(deliveries).groupBy("work_id", "pos").agg(
        F.max(version).alias("new"), F.max(F.when(early, version)).alias("old")
    )
    occurrences = F.concat(
        F.transform(words("old.text"), lambda w: F.struct(w.alias("word"), F.lit(1).alias("before"), F.lit(0).alias("after"))),
        F.transform(words("new.text"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("before"), F.lit(1).alias("after"))),
    )
    return (
        lines.select("work_id", F.explode(occurrences).alias("o"))
        .groupBy("work_id", F.col("o.word").alias("word"))
        .agg(F.sum("o.before").alias("n_before"), F.sum("o.after").alias("n_after"))
        .where(F.col("n_before") != F.col("n_after"))
    )


def most_similar_authors(unsigned: DataFrame, authors: DataFrame) -> DataFrame:
    """The author whose word counts have the largest cosine with each unsigned work's:
    ``work_id, author_id, similarity``, ties to the smallest id.

    ``unsigned`` holds ``work_id, word, n`` and ``authors`` holds ``author_id, word, n``. A work that
    shares no word with any author gets a null author and similarity 0.
    """
    found = most_similar(unsigned.withColumnRenamed("work_id", "id"), authors.withColumnRenamed("author_id", "id"))
    found = found.withColumnsRenamed({"id": "work_id", "match": "author_id"})
    return unsigned.select("work_id").distinct().join(found, on="work_id", how="left").select(
        "work_id", "author_id", F.coalesce("similarity", F.lit(0.0)).alias("similarity")
    )


def neighbouring_words(lines: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Every two words that follow each other in a work, across line ends: ``first, second``.

    Lines find their predecessor within a block of ``2 ** block_bits`` positions. The pairs that
    span two blocks come from one row per block, so no task holds a whole work.
    """
    block = f"_scan_block{DEFAULT_LEVELS}"  # there already if the lines were dealt by block
    block = F.col(block) if block in lines.columns else F.shiftright("pos", block_bits)
    spoken = lines.select("work_id", "pos", block.alias("block"), words("text").alias("words")).where(F.size("words") > 0)
    in_block = Window.partitionBy("work_id", "block").orderBy("pos")
    before = F.lag(F.element_at("words", -1)).over(in_block)
    run = spoken.select(F.array_compact(F.concat(F.array(before), F.col("words"))).alias("run"))
    inside = run.select(
        F.explode(
            F.arrays_zip(
                F.slice("run", 1, F.size("run") - 1).alias("first"), F.slice("run", 2, F.size("run") - 1).alias("second")
            )
        ).alias("pair")
    ).select("pair.first", "pair.second")
    edges = spoken.groupBy("work_id", "block").agg(
        F.min_by(F.element_at("words", 1), "pos").alias("second"), F.max_by(F.element_at("words", -1), "pos").alias("last")
    )
    previous = F.lag("last").over(Window.partitionBy("work_id").orderBy("block"))
    spanning = edges.select(previous.alias("first"), "second").where(F.col("first").isNotNull())
    return inside.unionByName(spanning)


def pair_lift(pairs: DataFrame, stop: DataFrame) -> DataFrame:
    """How much more often than by chance two words meet, from counted pairs ``first, second, n``:
    ``first, second, n, lift``. Pairs with a stop word count towards the totals only."""
    total = pairs.agg(F.sum("n")).first()[0] or 0
    # Written, as measuring them for a broadcast would count the pairs twice.
    firsts = write_table(drop_stop_words(pairs.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("_f")), stop), "first_words")
    seconds = write_table(drop_stop_words(pairs.groupBy(F.col("second").alias("word")).agg(F.sum("n").alias("_s")), stop), "second_words")
    lift = F.col("n") * F.lit(float(total)) / (F.col("_f").cast("double") * F.col("_s"))
    return (
        pairs.join(bounded_broadcast(firsts.withColumnRenamed("word", "first")), on="first")
        .join(bounded_broadcast(seconds.withColumnRenamed("word", "second")), on="second")
        .select("first", "second", "n", lift.alias("lift"))
    )


# ---------------------------------------------------------------- jobs


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that set each work apart from the rest of the corpus:
    ``work_id, word, n, works, tf_idf, rank``."""
    tokens = word_tokens(lines_of(spark, data_dir), keep=["work_id"])
    counts = tokens.groupBy("work_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return distinctive_words_of(write_table(counts, "work_word_counts"))


def changed_word_counts(spark: SparkSession, data_dir: str, since: dt.datetime = CHANGED_SINCE) -> DataFrame:
    """Word counts to correct in published figures because of deliveries from ``since`` on:
    ``work_id, word, n_before, n_after``."""
    return count_changes(tables.text_lines(spark, data_dir), since)


def attribute_unsigned_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author whose vocabulary each work without a known author resembles most:
    ``work_id, author_id, name, similarity``."""
    tokens = drop_stop_words(word_tokens(lines_of(spark, data_dir), keep=["work_id"]), stop_list_of(spark, data_dir))
    counts = write_table(tokens.groupBy("work_id", "word").agg(F.count(F.lit(1)).alias("n")), "work_word_counts")
    works = tables.works(spark, data_dir)
    unsigned = counts.join(works.where(F.col("author_id").isNull()).select("work_id"), on="work_id", how="left_semi")
    signed = counts.join(work_authors(works), on="work_id").groupBy("author_id", "word").agg(F.sum("n").alias("n"))
    names = tables.authors(spark, data_dir).select("author_id", "name")
    return most_similar_authors(unsigned, signed).join(names, on="author_id", how="left").select(
        "work_id", "author_id", "name", "similarity"
    )


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words without stop words, with how much more often they meet than by chance:
    ``first, second, n, lift``."""
    with kept(deal_by_block(lines_of(spark, data_dir), ["work_id"], "pos")) as lines:
        pairs = neighbouring_words(lines).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
        pairs = write_table(pairs, "word_pairs")
    return pair_lift(pairs, stop_list_of(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DISTINCTIVE_WORDS_SQL = "WITH " + CORPUS_SQL + r""",
counts AS (SELECT work_id, word, count(*) AS n FROM tokens GROUP BY ALL),
scored AS (
  SELECT work_id, word, n, count(*) OVER (PARTITION BY word) AS works,
         n / sum(n) OVER (PARTITION BY work_id)
           * ln((SELECT count(DISTINCT work_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS tf_idf
  FROM counts
)
SELECT work_id, word, n, works, tf_idf,
       CAST(rank() OVER (PARTITION BY work_id ORDER BY round(ln(tf_idf), 12) DESC) AS INTEGER) AS rank
FROM scored WHERE tf_idf > 0 QUALIFY rank <= 10"""

CHANGED_WORD_COUNTS_SQL = "WITH " + CORPUS_SQL + r""",
earlier AS (
  SELECT work_id, pos, text FROM text_lines
  WHERE work_id IS NOT NULL AND pos IS NOT NULL AND fetched_at < TIMESTAMP '2024-07-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY work_id, pos ORDER BY fetched_at DESC) = 1
),
before AS (
  SELECT work_id, word, count(*) AS n
  FROM (SELECT work_id, unnest(regexp_extract_all(lower(text), '{word}')) AS word FROM earlier) GROUP BY ALL
),
after AS (SELECT work_id, word, count(*) AS n FROM tokens GROUP BY ALL)
SELECT work_id, word, coalesce(before.n, 0) AS n_before, coalesce(after.n, 0) AS n_after
FROM before FULL JOIN after USING (work_id, word)
WHERE coalesce(before.n, 0) <> coalesce(after.n, 0)""".replace("{word}", WORD_SQL)

ATTRIBUTE_UNSIGNED_WORKS_SQL = "WITH " + CORPUS_SQL + r""",
counts AS (
  SELECT work_id, author_id, word, count(*) AS n FROM tokens JOIN works USING (work_id)
  WHERE word NOT IN (SELECT word FROM stop) GROUP BY ALL
),
a AS (SELECT work_id, word, n FROM counts WHERE author_id IS NULL),
b AS (SELECT author_id, word, sum(n) AS n FROM counts WHERE author_id IS NOT NULL GROUP BY ALL),
a_norm AS (SELECT work_id, sum(n * n) AS s FROM a GROUP BY ALL),
b_norm AS (SELECT author_id, sum(n * n) AS s FROM b GROUP BY ALL),
likeness AS (
  SELECT work_id, author_id, sum(a.n * b.n) / sqrt(any_value(a_norm.s)::DOUBLE * any_value(b_norm.s)) AS similarity
  FROM a JOIN b USING (word) JOIN a_norm USING (work_id) JOIN b_norm USING (author_id) GROUP BY ALL
),
best AS (
  SELECT * FROM likeness
  QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY round(similarity, 12) DESC, author_id) = 1
)
SELECT work_id, author_id, name, coalesce(similarity, 0) AS similarity
FROM a_norm LEFT JOIN best USING (work_id) LEFT JOIN authors USING (author_id)"""

WORD_PAIR_COUNTS_SQL = "WITH " + CORPUS_SQL + r""",
pairs AS (
  SELECT word AS first, lead(word) OVER (PARTITION BY work_id ORDER BY linenumber, word_index) AS second FROM tokens
),
counted AS (SELECT first, second, count(*) AS n FROM pairs WHERE second IS NOT NULL GROUP BY ALL),
weighed AS (
  SELECT first, second, n,
         n * sum(n) OVER () / (sum(n) OVER (PARTITION BY first)::DOUBLE * sum(n) OVER (PARTITION BY second)) AS lift
  FROM counted
)
SELECT * FROM weighed WHERE first NOT IN (SELECT word FROM stop) AND second NOT IN (SELECT word FROM stop)"""
