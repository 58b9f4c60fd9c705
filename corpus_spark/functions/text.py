"""Column expressions over text, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpus_spark.functions import patterns


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str, pattern: str = patterns.WORD) -> Column:
    """Array of the words of a text, lower-cased, left to right; NULL text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), F.lit(0)),
        F.array().cast("array<string>"),
    )


def matches(text: Column | str, pattern: str) -> Column:
    """True when the pattern is found in the text; NULL text is never a match."""
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def is_heading(text: Column | str, pattern: str = patterns.HEADING) -> Column:
    """True for a chapter heading line under the given rule."""
    return matches(text, pattern)


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(_col(text).rlike(patterns.BLANK), F.lit(True))


def first_match(text: Column | str, pattern: str) -> Column:
    """First match of a pattern, or NULL when there is none."""
    return F.regexp_substr(_col(text), F.lit(pattern))


def normalize_word(word: Column | str) -> Column:
    """Canonical form of a listed word: surrounding spaces removed, lower case."""
    return F.lower(F.trim(_col(word)))

