"""URL rules: all wildcard patterns are matched at once by a bit-parallel automaton.

Each pattern is a chain of states, one bit each, packed into as many 64-bit words as all patterns
need. One step per byte of the URL moves every pattern on with a few word operations (Shift-And):
a state is entered from the one before it if the byte fits, and states before a wildcard stay on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_spark.llm.arrays import text_bytes

# (verdict, host and path): the rule holds for the host and all its subdomains, below the path.
SITE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
# Hosts to block by name where no rule above fits; * stands for any characters within a host.
BLOCKED_HOSTS = ("*casino*", "*free-bets*", "*cheap-pills*", "*ads-track*", "*spam*", "*adult*", "*porn*", "*malware*", "*phishing*", "ads.*", "*.ads.*")


def site_pattern(rule: str) -> str:
    """The pattern of a host-and-path rule over ``canonical`` URLs."""
    host, _, path = rule.partition("/")
    return f"*.{host}//{path}**"


def host_pattern(glob: str) -> str:
    """The pattern of a host wildcard over ``canonical`` URLs."""
    return f".{glob}/**"


class Automaton:
    """Masks for a list of patterns: ``*`` is any run without ``/``, ``**`` any run at all."""

    def __init__(self, patterns: Sequence[str]):
        steps: list[list[tuple[int, set[int] | None]]] = []
        within = {b for b in range(256) if b != 47}
        for pattern in patterns:
            states: list[tuple[int, set[int] | None]] = [(-1, None)]  # the byte that enters, the bytes that stay
            rest = pattern.encode()
            while rest:
                if rest[:1] == b"*":
                    wide = rest[:2] == b"**"
                    enter, stay = states[-1]
                    states[-1] = (enter, set(range(256)) if wide else (stay or set()) | within)
                    rest = rest[2 if wide else 1 :]
                else:
                    states.append((rest[0], None))
                    rest = rest[1:]
            steps.append(states)
        bits = sum(map(len, steps))
        self.words = max(1, -(-bits // 64))
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        self.final = np.zeros((len(patterns), 2), np.int64)
        at = 0
        for k, states in enumerate(steps):
            self.begin[at // 64] |= np.uint64(1 << at % 64)
            for enter, stay in states:
                word, bit = at // 64, np.uint64(1 << at % 64)
                if enter >= 0:
                    self.enter[enter, word] |= bit
                for byte in stay or ():
                    self.stay[byte, word] |= bit
                at += 1
            self.final[k] = (at - 1) // 64, (at - 1) % 64

    def match(self, texts: pa.Array) -> np.ndarray:
        """Which patterns fit each whole text: a row per text, a column per pattern."""
        data, offsets = text_bytes(texts)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, left = offsets[:-1][order], lengths[order]
        state = np.tile(self.begin, (len(order), 1))
        carry = np.zeros_like(state)
        for k in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -k, "left"))  # texts longer than k
            now, byte = state[:n], data[starts[:n] + k]
            carry[:n, 1:] = now[:, :-1] >> np.uint64(63)
            state[:n] = (((now << np.uint64(1)) | carry[:n]) & self.enter[byte]) | (now & self.stay[byte])
        fits = np.empty((len(order), len(self.final)), bool)
        fits[order] = (state[:, self.final[:, 0]] >> self.final[:, 1].astype(np.uint64)) & np.uint64(1) == 1
        return fits


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[tuple[str, str]] = SITE_RULES,
    blocked_hosts: Sequence[str] = BLOCKED_HOSTS,
) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's ``url``.

    The longest site rule that fits decides (the first listed of equally long ones); where none
    fits, a host that fits a wildcard is blocked and any other allowed. A null URL, or one
    without ``://``, has an empty host and path, fits nothing and is allowed. Repeated pages are
    judged row by row; columns other than ``page_id`` and ``url`` are dropped.
    """
    rules = sorted(site_rules, key=lambda x: -len(x[1]))
    automaton = Automaton([*(site_pattern(r) for _, r in rules), *map(host_pattern, blocked_hosts)])
    names = np.array([r for _, r in rules] + [None], object)
    verdicts = np.array([v for v, _ in rules] + ["allow", "block"], object)
    n = len(rules)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = automaton.match(batch.column("canonical"))
            listed = np.column_stack((fits[:, :n], np.ones(len(fits), bool))).argmax(1)
            verdict = np.where(listed < n, listed, n + fits[:, n:].any(1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(names[listed], pa.string()), pa.array(verdicts[verdict], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    canonical = F.concat(F.lit("."), F.col("host"), F.lit("/"), F.col("path"))
    return (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("canonical", canonical)
        .mapInArrow(judged, "page_id long, host string, path string, rule string, verdict string")
    )
