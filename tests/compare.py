"""Comparing a Spark result with a DuckDB reference query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["authors", "works", "text_lines", "stop_words", "lexicon_entries", "term_counts", "topic_terms", "doc_topics", "documents", "embeddings", "benchmark"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (3, v.isoformat())
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, bool):
        return (4, v)
    if isinstance(v, int):
        return (1, round(float(v), 9))
    return (5, str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out)


def assert_same_rows(spark_df, reference: pd.DataFrame, rel: float = 1e-9) -> None:
    """The Spark result and the reference hold the same rows (order ignored, floats rounded)."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(reference.columns) == cols, (list(reference.columns), cols)
    a, b = rows_of(got, cols), rows_of(reference, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"first difference: spark {x} vs reference {y}"


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(p, q, rel) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y
