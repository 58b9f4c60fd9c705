"""Tokenizers: words per line, sentences and chapter pieces per work.

Words are line-local, so tokenizing is a narrow ``posexplode``. Sentences and chapter pieces
are defined over a work's whole text, but a break can only depend on its own line and on the
nearest earlier non-blank line, so both are computed line by line and stitched together with
blocked running sums (:mod:`corpus_spark.operators.scan`) instead of building one string per
work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_spark.functions import patterns
from corpus_spark.functions.text import is_blank, words
from corpus_spark.operators.scan import DEFAULT_BLOCK_BITS, ordered_scan, rank_within


def tokenize_words(
    df: DataFrame,
    text: str = "text",
    keep: Sequence[str] | None = None,
    pattern: str = patterns.WORD,
) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``word_index`` (0-based) and ``word``.

    Words are the matches of ``pattern`` in the lower-cased text; NULL text and text without a
    word give no rows.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != text]
    return df.select(*keep, F.posexplode(words(F.col(text), pattern)).alias("word_index", "word"))


def sentences(lines: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """One row per sentence of each work: ``work_id``, ``sentence_index`` (1-based), ``sentence``.

    The text of a work is its lines in ``pos`` order joined by single spaces (NULL as empty).
    It is cut after end punctuation (with optional closing quotes) that is followed by white
    space and an optional opening quote and an upper-case letter. Pieces are trimmed,
    lower-cased, and dropped when empty.
    """
    joined = _stitch(_sentence_segments(lines, block_bits), " ", block_bits)
    # Every piece after a break starts with the upper-case letter that follows it, and every
    # piece before a break ends with its punctuation, so only the single piece of an all-blank
    # work can be empty: piece ids are already the 0-based sentence positions.
    return joined.select(
        "work_id",
        (F.col("piece_id") + 1).alias("sentence_index"),
        F.lower(F.regexp_replace(F.col("raw"), r"^\s+|\s+$", "")).alias("sentence"),
    ).where(F.length("sentence") > 0)


def _sentence_segments(lines: DataFrame, block_bits: int) -> DataFrame:
    """Each line cut at the breaks inside it (``segs``), and whether a break falls just before it
    (``boundary``)."""
    t = F.coalesce(F.col("text"), F.lit(""))
    blank = is_blank(F.col("text"))
    pieces = F.regexp_extract_all(t, F.lit(patterns.SENTENCE_PIECE), F.lit(0))
    lead = F.regexp_extract(t, r"^\s*", 0)
    segs = F.when(blank, F.array(t)).otherwise(
        F.concat(
            F.array(F.concat(lead, F.element_at(pieces, 1))),
            F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
        )
    )
    starts_upper = ~blank & t.rlike(patterns.SENTENCE_START)
    ends_term = F.when(~blank, t.rlike(patterns.SENTENCE_END))

    per_line = lines.select(
        "work_id", "pos", segs.alias("segs"), starts_upper.alias("starts_upper"), ends_term.alias("ends_term")
    )
    with_prev = ordered_scan(
        per_line, ["work_id"], "pos", carries={"prev_end": F.col("ends_term")}, block_bits=block_bits, keep_block=True
    )
    boundary = (F.col("starts_upper") & F.coalesce(F.col("prev_end"), F.lit(False))).cast("bigint")
    return with_prev.withColumn("boundary", boundary)


WHITE = " \t\n\x0b\f\r"


def sentence_lengths(lines: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """The length of every sentence, without putting any together: ``work_id, piece_id, chars``.

    Every segment knows where its text begins and ends in the running text of the work. A sentence
    reaches from the first such place of its segments to the last, which leaves out the white space
    around it and needs only a minimum and a maximum.
    """
    widths = F.aggregate("segs", F.lit(0).cast("bigint"), lambda total, s: total + F.length(F.lower(s)) + 1)
    cuts = F.col("boundary") + (F.size("segs") - 1).cast("bigint")
    scanned = ordered_scan(
        _sentence_segments(lines, block_bits).withColumn("width", widths), ["work_id"], "pos", sums={"cuts": cuts, "upto": F.col("width")}, block_bits=block_bits
    )
    # Running ends of the line's segments, each with the space that joins it to the next.
    ends = F.aggregate(
        "segs",
        F.array(F.col("upto") - F.col("width")),
        lambda places, s: F.concat(places, F.array(F.element_at(places, -1) + F.length(F.lower(s)) + 1)),
    )
    segments = scanned.select(
        "work_id", (F.col("cuts") - (F.size("segs") - 1)).alias("first_id"), ends.alias("ends"), F.posexplode("segs").alias("k", "seg")
    )
    start, end = F.element_at("ends", F.col("k") + 1), F.element_at("ends", F.col("k") + 2) - 1
    seg = F.lower("seg")
    begins = start + F.length(seg) - F.length(F.ltrim(seg, F.lit(WHITE)))
    stops = end - F.length(seg) + F.length(F.rtrim(seg, F.lit(WHITE)))
    filled = segments.where(F.length(F.ltrim(F.col("seg"), F.lit(WHITE))) > 0)
    return filled.groupBy("work_id", (F.col("first_id") + F.col("k")).alias("piece_id")).agg((F.max(stops) - F.min(begins)).alias("chars"))


def _stitch(per_line: DataFrame, joiner: str, block_bits: int) -> DataFrame:
    """Join line segments into pieces of a work's text.

    ``per_line`` has ``work_id, pos``, the line's ``segs`` (its text cut at breaks inside the
    line) and ``boundary`` (1 when a break falls just before the line). A piece's id is the
    number of breaks before it, from one blocked running sum; segments with the same id are
    joined in reading order with ``joiner``. Returns ``work_id, piece_id, raw``.
    """
    numbered = ordered_scan(
        per_line,
        ["work_id"],
        "pos",
        sums={"cuts": F.col("boundary") + (F.size("segs") - 1).cast("bigint")},
        block_bits=block_bits,
    )
    numbered = numbered.drop(*[c for c in numbered.columns if c.startswith("_scan_block")])
    first_id = F.col("cuts") - (F.size("segs") - 1)
    segments = numbered.select(
        "work_id", "pos", first_id.alias("first_id"), F.posexplode("segs").alias("k", "seg")
    ).select("work_id", (F.col("first_id") + F.col("k")).alias("piece_id"), "pos", "k", "seg")
    return segments.groupBy("work_id", "piece_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "k", "seg"))), lambda s: s["seg"]),
            joiner,
        ).alias("raw")
    )


def regex_pieces(
    lines: DataFrame, pattern: str = patterns.CHAPTER_SPLIT, block_bits: int = DEFAULT_BLOCK_BITS
) -> DataFrame:
    """Pieces of each work's text cut on a pattern: ``work_id, piece_index, piece``.

    The text of a work is its lines in ``pos`` order joined by newlines (NULL as empty); every
    match is removed, and pieces that are empty or only white space are dropped. The pattern
    must not match across a line break (a match is found within one line).
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    per_line = lines.select("work_id", "pos", F.split(t, pattern, -1).alias("segs"), F.lit(0).cast("bigint").alias("boundary"))
    joined = _stitch(per_line, "\n", block_bits).where(F.col("raw").rlike(r"\S"))
    ranked = rank_within(joined, ["work_id"], "piece_id", "piece_index", block_bits=block_bits)
    return ranked.select("work_id", "piece_index", F.col("raw").alias("piece"))


def chapter_piece_counts(
    lines: DataFrame, pattern: str = patterns.CHAPTER_SPLIT, block_bits: int = DEFAULT_BLOCK_BITS
) -> DataFrame:
    """Per work, the number of non-blank pieces left after cutting its text on ``pattern``.

    The text of a work is its lines in ``pos`` order joined by newlines (NULL as empty); each
    match is removed. Works without a non-blank piece are absent.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    segs = F.split(t, pattern, -1)
    nonblank = F.transform(segs, lambda s: s.rlike(r"\S"))
    n_matches = F.size(segs) - 1
    line_nonblank = t.rlike(r"\S")
    # State after the line: does the currently open piece already hold a non-blank character?
    state_after = F.when(n_matches > 0, F.element_at(nonblank, -1)).when(line_nonblank, F.lit(True))
    per_line = lines.select(
        "work_id", "pos", nonblank.alias("nonblank"), state_after.alias("state_after")
    )
    scanned = ordered_scan(
        per_line, ["work_id"], "pos", carries={"open_has_text": F.col("state_after")}, block_bits=block_bits
    )
    first = (F.element_at("nonblank", 1) & ~F.coalesce(F.col("open_has_text"), F.lit(False))).cast("bigint")
    rest = F.aggregate(
        F.slice("nonblank", 2, F.greatest(F.size("nonblank") - 1, F.lit(0))),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x.cast("bigint"),
    )
    return (
        scanned.groupBy("work_id")
        .agg(F.sum(first + rest).alias("chapters"))
        .where(F.col("chapters") > 0)
    )
