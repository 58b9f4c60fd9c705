"""Writing job results as parquet tables in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from corpus_spark.session import new_output_dir


def write_table(df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as parquet and return the table read back from storage.

    Without ``path`` the table goes to a fresh folder under the session's shared folder. The
    read-back DataFrame starts from the written files, which also cuts the lineage of long jobs.
    """
    spark = df.sparkSession
    target = path or new_output_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)
