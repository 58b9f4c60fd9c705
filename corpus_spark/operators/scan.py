"""Running sums and carried values in reading order, without putting a whole group in one task.

A plain ``Window.partitionBy(work).orderBy(pos)`` sends every line of a work to one task, so a
work holding a large share of the corpus becomes one huge task. :func:`ordered_scan` cuts each
group into blocks of consecutive order values (``order >> block_bits``): rows are scanned inside
their block, each block is summarised to one row, and the block summaries are scanned in turn
(recursively, ``levels`` deep) to give every block its offset. Every window then holds at most
``2 ** block_bits`` order values of one group, and the top level holds only one row per
``2 ** (block_bits * levels)`` order values.

The order column must be an integer that is distinct within a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_BITS = 12
DEFAULT_LEVELS = 3


def deal_by_block(df: DataFrame, keys: Sequence[str], order: str, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Shuffle rows to the tasks of their blocks, where later scans with ``keep_block`` find them.

    What is derived from a column afterwards, such as the words of a text, need not be shuffled. The
    number of partitions is fixed, so that joins by block find both sides dealt alike.
    """
    block = f"_scan_block{DEFAULT_LEVELS}"
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(block, F.shiftright(order, block_bits)).repartition(partitions, *keys, block)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Mapping[str, Column] | None = None,
    carries: Mapping[str, Column] | None = None,
    block_bits: int = DEFAULT_BLOCK_BITS,
    levels: int = DEFAULT_LEVELS,
    keep_block: bool = False,
) -> DataFrame:
    """Add running sums and carried values per group in ``order`` order.

    ``sums`` maps an output name to a numeric column; the output is its sum over the rows of the
    group up to and including the current row. ``carries`` maps an output name to a column; the
    output is its last non-NULL value strictly before the current row (NULL if none).

    With ``keep_block`` the block column stays in the output; a following scan with the same
    settings reuses it, so its rows are already partitioned by block and need no new shuffle.
    """
    sums = dict(sums or {})
    carries = dict(carries or {})
    keys = list(keys)
    blk = f"_scan_block{levels}"
    base = df.withColumns({f"_sv_{n}": c for n, c in sums.items()})
    base = base.withColumns({f"_cv_{n}": c for n, c in carries.items()})
    if blk not in df.columns:
        base = base.withColumn(blk, F.shiftright(F.col(order), block_bits))

    if levels <= 1:
        out = _window_scan(base, keys, order, sums, carries)
        return out if keep_block else out.drop(blk)

    w_block = Window.partitionBy(*keys, blk).orderBy(order)
    within = base.withColumns(
        {
            **{
                f"_in_{n}": F.sum(f"_sv_{n}").over(
                    w_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                )
                for n in sums
            },
            **{
                f"_in_{n}": F.last(f"_cv_{n}", ignorenulls=True).over(
                    w_block.rowsBetween(Window.unboundedPreceding, -1)
                )
                for n in carries
            },
        }
    )

    summary_aggs = [F.sum(f"_sv_{n}").alias(f"_bs_{n}") for n in sums] + [
        F.max_by(f"_cv_{n}", F.when(F.col(f"_cv_{n}").isNotNull(), F.col(order))).alias(f"_bc_{n}")
        for n in carries
    ]
    if not summary_aggs:
        summary_aggs = [F.count(F.lit(1)).alias("_rows")]
    blocks = base.groupBy(*keys, blk).agg(*summary_aggs)
    blocks = ordered_scan(
        blocks,
        keys,
        blk,
        sums={f"_pre_{n}": F.col(f"_bs_{n}") for n in sums},
        carries={f"_pre_{n}": F.col(f"_bc_{n}") for n in carries},
        block_bits=block_bits,
        levels=levels - 1,
    )
    offsets = blocks.select(
        *keys,
        blk,
        *[(F.col(f"_pre_{n}") - F.col(f"_bs_{n}")).alias(f"_off_{n}") for n in sums],
        *[F.col(f"_pre_{n}").alias(f"_off_{n}") for n in carries],
    )
    joined = within.join(offsets, on=[*keys, blk], how="left")
    out = joined.withColumns(
        {
            **{n: F.col(f"_in_{n}") + F.coalesce(F.col(f"_off_{n}"), F.lit(0)) for n in sums},
            **{n: F.coalesce(F.col(f"_in_{n}"), F.col(f"_off_{n}")) for n in carries},
        }
    )
    helper = ([] if keep_block else [blk]) + [f"_sv_{n}" for n in sums] + [f"_cv_{n}" for n in carries]
    helper += [f"_in_{n}" for n in [*sums, *carries]] + [f"_off_{n}" for n in [*sums, *carries]]
    return out.drop(*helper)


def _window_scan(base, keys, order, sums, carries):
    w = Window.partitionBy(*keys).orderBy(order)
    out = base.withColumns(
        {
            **{
                n: F.sum(f"_sv_{n}").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                for n in sums
            },
            **{
                n: F.last(f"_cv_{n}", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
                for n in carries
            },
        }
    )
    return out.drop(*[f"_sv_{n}" for n in sums], *[f"_cv_{n}" for n in carries])


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str,
    block_bits: int = DEFAULT_BLOCK_BITS,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Add the 1-based rank of ``order`` within each group (order values distinct per group)."""
    return ordered_scan(
        df, keys, order, sums={name: F.lit(1).cast("bigint")}, block_bits=block_bits, levels=levels
    )
