"""Line tables: latest delivery per position, line numbers and chapter numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_spark.functions import patterns
from corpus_spark.functions.text import is_heading
from corpus_spark.operators.scan import DEFAULT_BLOCK_BITS, DEFAULT_LEVELS, ordered_scan

LINE_KEYS = ["work_id", "pos"]


def valid_line_rows(raw: DataFrame) -> DataFrame:
    """Rows that carry a work, a position and a fetch time (text may be NULL)."""
    return raw.where(
        F.col("work_id").isNotNull() & F.col("pos").isNotNull() & F.col("fetched_at").isNotNull()
    )


def latest_versions(raw: DataFrame) -> DataFrame:
    """Keep, per (work_id, pos), the delivery with the latest ``fetched_at``.

    Rows equal in work, position and fetch time are copies, so ties collapse. The aggregate is
    computed partially before the shuffle, so even a position delivered a huge number of times
    costs one row per map task.
    """
    latest = F.max(F.struct(F.col("fetched_at"), F.col("text"))).alias("_latest")
    return (
        valid_line_rows(raw)
        .groupBy(*LINE_KEYS)
        .agg(latest)
        .select(*LINE_KEYS, F.col("_latest.text").alias("text"), F.col("_latest.fetched_at").alias("fetched_at"))
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """The clean line table ``(work_id, pos, text)``: latest delivery of every position."""
    return latest_versions(raw).select(*LINE_KEYS, "text")


def annotate(
    lines: DataFrame,
    heading: str = patterns.HEADING,
    block_bits: int = DEFAULT_BLOCK_BITS,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Add ``linenumber`` (1-based rank of ``pos`` in its work) and ``chapter``.

    ``chapter`` counts the heading lines at or before each line, so lines before the first
    heading are chapter 0. Blank and NULL lines count as lines; NULL text is never a heading.
    Both numbers come from one blocked running sum, so a very large work is spread over many
    tasks.
    """
    return ordered_scan(
        lines,
        ["work_id"],
        "pos",
        sums={
            "linenumber": F.lit(1).cast("bigint"),
            "chapter": is_heading(F.col("text"), heading).cast("bigint"),
        },
        block_bits=block_bits,
        levels=levels,
    )


def number_lines(lines: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS, keep_block: bool = False) -> DataFrame:
    """Add only ``linenumber``, the 1-based rank of ``pos`` within its work."""
    sums = {"linenumber": F.lit(1).cast("bigint")}
    return ordered_scan(lines, ["work_id"], "pos", sums=sums, block_bits=block_bits, keep_block=keep_block)


def text_to_lines(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per line of a multi-line text: ``keep`` columns, ``line`` (1-based) and ``text``.

    Lines end at ``\n`` (a ``\r`` just before it is removed); blank lines are kept, and a
    NULL text gives no rows.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != text]
    parts = F.posexplode(F.split(F.col(text), r"\r?\n", -1)).alias("_line", "_text")
    return df.select(*keep, parts).select(
        *keep, (F.col("_line") + 1).cast("int").alias("line"), F.col("_text").alias("text")
    )


def section_index(linenumber: str = "linenumber", size: int = 80):
    """Section of a line: ``floor(linenumber / size)``, so section 0 holds lines 1 to size - 1."""
    return F.floor(F.col(linenumber) / F.lit(size)).cast("bigint")
