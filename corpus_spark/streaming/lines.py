"""Streaming maintenance of the clean line table and of analyses derived from it.

Raw deliveries arrive as a file stream. Every micro-batch is merged into the clean line table by
the same load as in batch jobs, which rewrites only the blocks of positions that it touches. Late
rows with an older ``fetched_at`` and exact repeats change nothing, so the order of arrival never
matters, and a micro-batch that runs again after a restart finds nothing left to change.

What follows from the lines is stored by the same loads. Word counts are sums of additive deltas, one
for each change of a line. Polarity counts are kept per line and replaced together with its block.
Either way the current result is always the same as a batch run over every delivery seen so far. No
line text is kept in streaming state.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpus_spark.functions.text import words
from corpus_spark.operators.lines import section_index
from corpus_spark.sources.ingest import BLOCK_KEYS, first_places, merge_lines, read_block_rows, read_log
from corpus_spark.sources.tables import TEXT_LINES


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw deliveries read as a stream of parquet files with the declared line schema.

    ``source`` is a folder that receives new parquet files, or a single parquet file.
    """
    reader = spark.readStream.schema(TEXT_LINES)
    if source.rstrip("/").endswith(".parquet"):
        # A file stream lists a folder or a glob; a glob that matches only this file keeps the
        # file's folder (which may hold other tables) out of the stream.
        folder, _, name = source.rstrip("/").rpartition("/")
        source = f"{folder}/[{name[0]}]{name[1:]}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(writer, every: str | None) -> StreamingQuery | None:
    """Start a stream: with ``every`` (e.g. ``"1 minute"``) it keeps running on that trigger and
    the query is returned; without it, everything available is processed and the call waits."""
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


# ---------------------------------------------------------------- clean line table


def run_line_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
    logs: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    block_rows: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> StreamingQuery | None:
    """Merge deliveries arriving at ``source`` into the clean line table at ``table``.

    :func:`corpus_spark.sources.ingest.current_lines` reads the table. Rejected rows go to its
    folder ``quarantine``. ``logs`` and ``block_rows`` are kept as in :func:`merge_lines`.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_lines(batch, table, f"{table}/quarantine", logs, block_rows)

    writer = line_stream(spark, source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, every)


# ---------------------------------------------------------------- running word counts


def run_word_counts(
    spark: SparkSession, source: str, stop: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Maintain the clean line table and signed non-stop word deltas of every line change."""

    def deltas(changes: DataFrame) -> DataFrame:
        found = changes.select("work_id", "sign", F.explode(words("text")).alias("word")).join(stop, on="word", how="left_anti")
        return found.groupBy("work_id", "word").agg(F.sum("sign").alias("delta")).where("delta != 0")

    return run_line_ingest(spark, source, table, checkpoint, every, {"word_deltas": deltas})


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current ``(work_id, word, n)`` from the delta log; words with no occurrence left vanish."""
    deltas = read_log(spark, table, f"{table}/word_deltas", "work_id long, word string, delta long")
    return deltas.groupBy("work_id", "word").agg(F.sum("delta").alias("n")).where(F.col("n") >= 1)


# ---------------------------------------------------------------- running polarity arc


def run_polarity_counts(
    spark: SparkSession, source: str, flags: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Maintain the clean line table and the polarity counts of every line with a labelled word."""
    polar = flags.where(F.col("polar_positive") | F.col("polar_negative")).select("word", "polar_positive", "polar_negative")

    def counts(lines: DataFrame) -> DataFrame:
        found = lines.select(*BLOCK_KEYS, "place", F.explode(words("text")).alias("word")).join(polar, "word")
        sums = [F.sum(F.col(f"polar_{label}").cast("long")).alias(label) for label in ("positive", "negative")]
        return found.groupBy(*BLOCK_KEYS, "place").agg(*sums)

    return run_line_ingest(spark, source, table, checkpoint, every, block_rows={"polarity_counts": counts})


def read_polarity_arc(spark: SparkSession, table: str, size: int = 80) -> DataFrame:
    """Current arc ``(work_id, index, negative, positive, sentiment)`` in sections of ``size`` lines.

    Line numbers are places in blocks plus the lines of earlier blocks, so a late line shifts the
    sections after it without being followed by any other work. Sections without a match are absent.
    """
    counts = read_block_rows(spark, table, "polarity_counts", "work_id long, block long, place long, positive long, negative long")
    numbered = counts.join(first_places(spark, table), BLOCK_KEYS).withColumn("linenumber", F.col("earlier") + F.col("place"))
    arc = numbered.groupBy("work_id", section_index(size=size).alias("index")).agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive"))
    return arc.withColumn("sentiment", F.col("positive") - F.col("negative"))


# ---------------------------------------------------------------- hourly fetch volume


def utc_hour(ts: str):
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def run_hourly_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Maintain delivery counts per (UTC hour of ``fetched_at``, work) without a watermark,
    so rows are counted in their own hour however late they arrive. Each micro-batch appends
    its updated counts tagged with the batch id; a replayed batch appends identical rows."""
    counts = (
        line_stream(spark, source)
        .where(F.col("fetched_at").isNotNull())
        .groupBy(utc_hour("fetched_at").alias("window_start"), "work_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    def append_batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    writer = counts.writeStream.outputMode("update").foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    return _start(writer, every)


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current ``(window_start, rows, works)`` from the appended count updates."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("window_start", "work_id").agg(F.max_by("rows", "batch_id").alias("rows"))
    return latest.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("work_id").alias("works")
    )
