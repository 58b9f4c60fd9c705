"""Writing small hand-made corpus tables for job-level tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from corpus_spark.sources.tables import SCHEMAS

BASE_TIME = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds: int) -> dt.datetime:
    return BASE_TIME + dt.timedelta(seconds=seconds)


def write_tables(spark: SparkSession, **tables: list[tuple]) -> str:
    """Write the given tables (rows in declared column order) to a fresh folder and return it.
    Tables that are not given are written empty."""
    folder = tempfile.mkdtemp(prefix="corpus-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
