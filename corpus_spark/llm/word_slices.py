"""Texts of any length as short slices of whole words, for work that goes word by word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text (null: empty), one at a time."""
    for text in pc.cast(column, pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield text.as_py() or b""


def word_slices(text: bytes, separator: re.Pattern[bytes], size: int = SLICE_BYTES) -> Iterator[bytes]:
    """``text`` cut at separators into slices of about ``size`` bytes, so that no word is cut.

    A word longer than that makes its slice longer.
    """
    start = 0
    while len(text) - start > size:
        cut = separator.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text
