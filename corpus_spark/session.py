"""Session helpers: where jobs write their tables, and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup table that is broadcast to every task, in rows and in bytes of its values.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder, or else one in its
    warehouse, which all executors reach as well."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Rows that are read several times stay in executor memory (spilling to disk) within the block.
    What is derived from them must be written before it ends."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def value_bytes(column: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes; a null takes as much as a number."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(column)
    elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.StringType, T.BinaryType)):
        size = F.aggregate(column, F.lit(0), lambda total, x: total + 8 + F.coalesce(F.octet_length(x), F.lit(0)))
    elif isinstance(kind, (T.ArrayType, T.MapType)):
        size = 16 * F.size(column)
    else:
        return F.lit(8)
    return 8 + F.coalesce(size, F.lit(0))


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when a lookup table keeps within both limits, measured on at most ``max_rows + 1`` rows."""
    size = sum((value_bytes(F.col(f"`{field.name}`"), field.dataType) for field in df.schema), F.lit(0)).cast("long")
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (total or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a lookup table for broadcast when it is small enough, in rows and in bytes.

    A table that has grown past either limit, be it by more rows or by longer values, falls back to
    a shuffle join instead of being copied to every task.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df
