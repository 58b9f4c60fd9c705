"""The words around each word of a running text that is stored line by line.

A context may reach over many short or blank lines, and a work may hold a large share of the corpus,
so neither a fixed number of lines nor one task per work will do. Lines are cut into blocks of
positions, as in :mod:`corpus_spark.operators.scan`. Inside a block, each line takes the nearest words
from the lines beside it. Each block is then summed up by its first and last words, the blocks
exchange those in the same way, and every line adds what its block received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_spark.operators.scan import DEFAULT_BLOCK_BITS, DEFAULT_LEVELS
from corpus_spark.sources.output import write_table


def _first(words: Column, n: int) -> Column:
    return F.slice(words, 1, n)


def _last(words: Column, n: int) -> Column:
    return F.slice(words, F.greatest(F.size(words) - n + 1, F.lit(1)), n)


def neighbouring_words(
    lines: DataFrame,
    keys: Sequence[str],
    order: str,
    n: int,
    block_bits: int = DEFAULT_BLOCK_BITS,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Add ``before`` and ``after``: the ``n`` words of the group just before and after each line.

    ``lines`` has the line's ``words`` (an array) and an integer ``order`` that is distinct within a
    group. Lines without words are left out, as no word has its place there. At the ends of a group
    the arrays are shorter. Lines that come from a scan with ``keep_block`` are already dealt by
    block and are not shuffled again.
    """
    ends = {"_head": _first(F.col("words"), n), "_tail": _last(F.col("words"), n)}
    filled = lines.where(F.size("words") > 0).withColumns(ends)
    return _exchange(filled, list(keys), order, n, block_bits, levels).drop("_head", "_tail")


def _exchange(rows: DataFrame, keys: list[str], order: str, n: int, block_bits: int, levels: int) -> DataFrame:
    """Add ``before`` and ``after`` to rows that each have their first and last words, at least one."""
    block = f"_scan_block{levels}"
    if levels > 1:
        if block not in rows.columns:
            rows = rows.withColumn(block, F.shiftright(order, block_bits))
        keys = [*keys, block]
    window = Window.partitionBy(*keys).orderBy(order)
    # Every row has a word, so the n rows beside it hold at least n words, if there are so many.
    inside = rows.withColumns(
        {
            "before": _last(F.flatten(F.collect_list("_tail").over(window.rowsBetween(-n, -1))), n),
            "after": _first(F.flatten(F.collect_list("_head").over(window.rowsBetween(1, n))), n),
        }
    )
    if levels <= 1:
        return inside
    blocks = inside.groupBy(*keys).agg(
        F.min_by(_first(F.concat("_head", "after"), n), order).alias("_head"),
        F.max_by(_last(F.concat("before", "_tail"), n), order).alias("_tail"),
    )
    # Written, as the exchange reads the blocks several times and would split the texts anew each time.
    beside = _exchange(write_table(blocks, "block_ends"), keys[:-1], block, n, block_bits, levels - 1)
    beside = beside.select(*keys, F.col("before").alias("_earlier"), F.col("after").alias("_later"))
    wider = {"before": _last(F.concat("_earlier", "before"), n), "after": _first(F.concat("after", "_later"), n)}
    return inside.join(beside, keys).withColumns(wider).drop(block, "_earlier", "_later")


def words_in_context(lines: DataFrame, n: int) -> DataFrame:
    """One row per word of lines that went through :func:`neighbouring_words`.

    ``words`` is replaced by ``word_index`` (0-based), ``word``, and the up to ``n`` words ``before``
    and ``after`` it in the running text.
    """
    kept = [c for c in lines.columns if c not in ("words", "before", "after")]
    rows = lines.select(*kept, F.concat("before", "words", "after").alias("_text"), F.size("before").alias("_from"), F.posexplode("words").alias("word_index", "word"))
    at = F.col("_from") + F.col("word_index")  # 0-based place in _text
    before = F.slice("_text", F.greatest(at - n, F.lit(0)) + 1, F.least(at, F.lit(n)))
    return rows.select(*kept, "word_index", "word", before.alias("before"), F.slice("_text", at + 2, n).alias("after"))
