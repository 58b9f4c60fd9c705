"""Merging raw line deliveries into the clean line table.

The clean line table holds one row per (work_id, pos): the delivery with the latest
``fetched_at``. It is stored by blocks of positions. A load rewrites only the blocks that its
deliveries touch, under ``<table>/lines/load=<id>``, and the newest load of a block holds all its
lines. A small index, ``<table>/blocks``, says which files hold which blocks and how many lines each
has, so readers and loads open only the files that they need. The last step of a load adds its id to
``<table>/loads``, and readers use only what is listed there: a load that stops halfway, even while
its files are being moved into place, changes nothing, and the next one starts again. The latest
fetch wins, so loading the same rows twice, or loading batches in any order, gives the same table.
Loads of one table run one after another.

Each line is stored with its place in its block. A late line therefore renumbers its own block only;
the line numbers after it move by the new count of that block (:func:`numbered_lines`).

Tables that follow from the lines are kept up to date by each load as well: logs of additive changes,
such as word counts, and rows per block that are replaced together with their block.

Rows missing a work, a position or a fetch time are rejected into a quarantine table; rows
with NULL text are reported there too, but still loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_spark.operators.lines import LINE_KEYS, valid_line_rows
from corpus_spark.operators.scan import ordered_scan
from corpus_spark.sources.tables import TEXT_LINES

LINE_COLUMNS = ["work_id", "pos", "text", "fetched_at"]
LOADS = "load string"
BLOCK_KEYS = ["work_id", "block"]
STORED_LINES = "work_id long, pos long, text string, fetched_at timestamp, block long, place long, load string"
# ``version`` is the load that last changed the block; compaction moves a block without changing it.
STORED_BLOCKS = "work_id long, block long, lines long, file string, version string"
REJECTED = "work_id long, pos long, text string, fetched_at timestamp, reason string"
# A block covers 2**BLOCK_BITS positions of a work.
BLOCK_BITS = 12
# Compaction rewrites the blocks of files in which at most this share of the lines is current.
SPARSE_SHARE = 0.5


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows to set aside or report, with a ``reason``: ``missing_key`` rows are rejected,
    ``null_text`` rows are loaded but reported."""
    missing = F.col("work_id").isNull() | F.col("pos").isNull() | F.col("fetched_at").isNull()
    reason = F.when(missing, F.lit("missing_key")).when(F.col("text").isNull(), F.lit("null_text"))
    return raw.select(*LINE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that loads append to, empty before the first of them has written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def finished_loads(spark: SparkSession, table: str) -> DataFrame:
    """The ``load`` ids of the finished loads of a line table, none before the first."""
    return _read(spark, f"{table}/loads", LOADS)


def read_log(spark: SparkSession, table: str, path: str, schema: str) -> DataFrame:
    """The rows that finished loads of ``table`` wrote to ``path``, with their ``load``."""
    return _read(spark, path, f"{schema}, load string").join(finished_loads(spark, table), "load", "left_semi")


def read_quarantine(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """The quarantined rows of finished loads, with their ``reason`` and ``load``."""
    return read_log(spark, table, quarantine, REJECTED)


def _all_blocks(spark: SparkSession, table: str) -> DataFrame:
    """The blocks that finished loads have written, with whether they are ``current``."""
    blocks = read_log(spark, table, f"{table}/blocks", STORED_BLOCKS)
    newest = blocks.groupBy(*BLOCK_KEYS).agg(F.max("load").alias("newest"))
    return blocks.join(newest, BLOCK_KEYS).withColumn("current", F.col("load") == F.col("newest")).drop("newest")


def current_blocks(spark: SparkSession, table: str) -> DataFrame:
    """Where the current lines are: ``work_id, block, lines, file, version, load``."""
    return _all_blocks(spark, table).where("current").drop("current")


def stored_lines(spark: SparkSession, table: str, blocks: DataFrame) -> DataFrame:
    """The stored rows of some of the :func:`current_blocks`. Only the files that hold them are opened."""
    files = [f"{table}/lines/load={row.load}/{row.file}" for row in blocks.select("load", "file").distinct().toLocalIterator()]
    if not files:
        return spark.createDataFrame([], STORED_LINES)
    rows = spark.read.schema(STORED_LINES).option("basePath", f"{table}/lines").parquet(*files)
    return rows.join(blocks.select(*BLOCK_KEYS, "load").distinct(), [*BLOCK_KEYS, "load"], "left_semi")


def current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The clean line table ``work_id, pos, text, fetched_at``."""
    return stored_lines(spark, table, current_blocks(spark, table)).select(*LINE_COLUMNS)


def first_places(spark: SparkSession, table: str) -> DataFrame:
    """``work_id, block, earlier``: how many lines of the work come before each block."""
    sizes = current_blocks(spark, table).groupBy(*BLOCK_KEYS).agg(F.sum("lines").alias("lines"))
    running = ordered_scan(sizes, ["work_id"], "block", sums={"upto": F.col("lines")}, levels=1)
    return running.select(*BLOCK_KEYS, (F.col("upto") - F.col("lines")).alias("earlier"))


def numbered_lines(spark: SparkSession, table: str) -> DataFrame:
    """The clean lines with their 1-based ``linenumber``, from stored places and counts of blocks."""
    lines = stored_lines(spark, table, current_blocks(spark, table)).join(first_places(spark, table), BLOCK_KEYS)
    return lines.select(*LINE_COLUMNS, (F.col("earlier") + F.col("place")).alias("linenumber"))


def read_block_rows(spark: SparkSession, table: str, name: str, schema: str) -> DataFrame:
    """The rows that loads derived from the current blocks and keep under ``name`` (see :func:`merge_lines`)."""
    versions = current_blocks(spark, table).select(*BLOCK_KEYS, F.col("version").alias("load")).distinct()
    return read_log(spark, table, f"{table}/{name}", schema).join(versions, [*BLOCK_KEYS, "load"], "left_semi").drop("load")


def _merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every position with its ``latest`` delivery and the ``old`` one, stored so far (or null).

    Partial aggregation collapses repeated deliveries before the shuffle."""
    version = F.struct("fetched_at", "text")
    both = stored.withColumn("is_stored", F.lit(True)).unionByName(incoming.withColumn("is_stored", F.lit(False)))
    return both.groupBy(*LINE_KEYS).agg(F.max(version).alias("latest"), F.max(F.when(F.col("is_stored"), version)).alias("old"))


def _signed_changes(merged: DataFrame) -> DataFrame:
    """``work_id, pos, text, sign``: -1 for each replaced line and +1 for what is there now."""
    versions = F.array(
        F.struct(F.col("old.text").alias("text"), F.when(F.col("old").isNotNull(), -1).alias("sign")),
        F.struct(F.col("latest.text").alias("text"), F.lit(1).alias("sign")),
    )
    changed = merged.where("NOT (latest <=> old)").select(*LINE_KEYS, F.inline(versions))
    return changed.where("sign IS NOT NULL")


def _next_load(spark: SparkSession, table: str) -> str:
    last = finished_loads(spark, table).agg(F.max("load")).first()[0]
    return f"{int(last.partition('-')[0]) + 1 if last else 1:012d}-{uuid.uuid4().hex}"


def _append(rows: DataFrame, path: str, load: str) -> None:
    rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(path)


def _written(spark: SparkSession, table: str, load: str) -> DataFrame:
    """The lines that a load has written."""
    return spark.read.schema(STORED_LINES).option("basePath", f"{table}/lines").parquet(f"{table}/lines/load={load}")


def _finish(spark: SparkSession, table: str, load: str) -> None:
    spark.range(1, numPartitions=1).select(F.lit(load).alias("load")).write.mode("append").parquet(f"{table}/loads")


def merge_lines(
    raw: DataFrame,
    table: str,
    quarantine: str,
    logs: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    block_rows: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> None:
    """Merge raw deliveries (the ``text_lines`` columns) into the clean line table at ``table``.

    ``logs`` maps folder names under ``table`` to functions that turn the changed lines
    (``work_id, pos, text, sign``) into rows to append there; :func:`read_log` reads them.
    ``block_rows`` maps such names to functions that turn all lines of the rewritten blocks
    (``work_id, block, place, text``) into rows with ``work_id`` and ``block``, which replace those
    of the same blocks; :func:`read_block_rows` reads them.
    """
    spark = raw.sparkSession
    load = _next_load(spark, table)
    raw = raw.select(*[F.col(f.name).cast(f.dataType) for f in TEXT_LINES.fields])
    _append(quarantine_rows(raw), quarantine, load)
    block = F.shiftright("pos", BLOCK_BITS).alias("block")
    incoming = valid_line_rows(raw).select(*LINE_COLUMNS)
    touched = incoming.select("work_id", block).distinct()
    stored = stored_lines(spark, table, current_blocks(spark, table).join(touched, BLOCK_KEYS, "left_semi"))
    merged = _merge(stored.select(*LINE_COLUMNS), incoming)
    if logs:
        merged = merged.persist()
    place = F.row_number().over(Window.partitionBy(*BLOCK_KEYS).orderBy("pos")).cast("long").alias("place")
    lines = merged.select(*LINE_KEYS, "latest.text", "latest.fetched_at", block)
    _append(lines.select("*", place), f"{table}/lines", load)
    for name, rows_of in (logs or {}).items():
        _append(rows_of(_signed_changes(merged)), f"{table}/{name}", load)
    if logs:
        merged.unpersist()
    if not incoming.isEmpty():
        written = _written(spark, table, load)
        _append(_index(written).withColumn("version", F.lit(load)), f"{table}/blocks", load)
        for name, rows_of in (block_rows or {}).items():
            _append(rows_of(written.select(*BLOCK_KEYS, "place", "text")), f"{table}/{name}", load)
    _finish(spark, table, load)


def _index(lines: DataFrame) -> DataFrame:
    """``work_id, block, lines, file`` of written lines."""
    return lines.groupBy(*BLOCK_KEYS, F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("lines"))


def compact_lines(spark: SparkSession, table: str, share: float = SPARSE_SHARE) -> int:
    """Gather the current blocks of files that mostly hold replaced ones, and return how many moved.

    The files stay where they are, as a reader may still be using them; :func:`unused_files` lists
    those that the owner of the table may delete.
    """
    blocks = _all_blocks(spark, table)
    live = F.sum(F.when(F.col("current"), F.col("lines")).otherwise(0))
    sparse = blocks.groupBy("load", "file").agg(live.alias("live"), F.sum("lines").alias("lines")).where((F.col("live") > 0) & (F.col("live") < F.col("lines")) & (F.col("live") <= share * F.col("lines")))
    # A block may lie in several files; all its parts move together.
    chosen = blocks.where("current").join(sparse.select("load", "file"), ["load", "file"], "left_semi").select(*BLOCK_KEYS).distinct()
    moved = current_blocks(spark, table).join(chosen, BLOCK_KEYS, "left_semi")
    versions = moved.select(*BLOCK_KEYS, "version").distinct()
    n = versions.count()
    if n:
        load = _next_load(spark, table)
        lines = stored_lines(spark, table, moved).drop("load")
        _append(lines.repartition(*BLOCK_KEYS), f"{table}/lines", load)
        _append(_index(_written(spark, table, load)).join(versions, BLOCK_KEYS), f"{table}/blocks", load)
        _finish(spark, table, load)
    return n


def unused_files(spark: SparkSession, table: str) -> DataFrame:
    """``path`` of every file of lines that no current block needs any more."""
    blocks = _all_blocks(spark, table).groupBy("load", "file").agg(F.max("current").alias("used")).where("NOT used")
    return blocks.select(F.format_string(f"{table.replace('%', '%%')}/lines/load=%s/%s", "load", "file").alias("path"))


def ingest_lines(raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Merge raw deliveries into the clean line table at ``table`` and return the new table.

    Quarantined rows are appended to ``quarantine``; :func:`read_quarantine` reads them.
    """
    merge_lines(raw, table, quarantine)
    return current_lines(raw.sparkSession, table)
