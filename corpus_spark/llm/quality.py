"""Text quality by a small byte-level convolutional network in NumPy.

Learned filters run over the bytes of overlapping chunks that cover the whole text. Their
responses are max-pooled over short stretches, averaged over each chunk and weighted into the
evidence that the chunk is junk. One more input per chunk is its echo: how well it repeats itself
at the best short distance. The strongest chunk decides, so a junk passage counts wherever it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_spark.llm.arrays import slices, text_bytes
from corpus_spark.llm.labelled import fold, training_sample

WIDTH = 5
FILTERS = 16
STRETCH = 32
BLOCK = 128  # a chunk is two blocks and begins at every block, so chunks overlap by half
DISTANCES = range(2, 34)
# Texts of more blocks than this are scored in parts of so many.
LONG_BLOCKS = 2_048
TRAINING_ROWS = 4_000
# Longer texts are scored, but do not train: the sample is held in memory as a whole.
TRAINING_TEXT_BYTES = 250_000
ROUNDS = 12
STEPS = 60
BATCH = 256


@dataclass
class QualityModel:
    """``table[k, b]`` holds the weights of the filters for byte ``b`` at place ``k``."""

    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    echo: np.ndarray
    intercept: float


def blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts padded with zeros to whole blocks (at least one each), the bytes filled in each
    block, and the first block of each text with the end."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // BLOCK))
    firsts = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros(firsts[-1] * BLOCK, np.uint8)
    out[np.repeat(firsts[:-1] * BLOCK - offsets[:-1], lengths) + np.arange(len(data))] = data
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    return out.reshape(-1, BLOCK), np.clip(np.repeat(lengths, counts) - place * BLOCK, 0, BLOCK), firsts


def responses(model: QualityModel, flat: np.ndarray) -> np.ndarray:
    """Filter responses where each filter window begins, before rectification."""
    padded = np.concatenate((flat, np.zeros(WIDTH - 1, np.uint8)))
    out = model.table[0].take(padded[: len(flat)], axis=0)
    for k in range(1, WIDTH):
        out += model.table[k].take(padded[k : k + len(flat)], axis=0)
    return out + model.bias


def echoes(flat: np.ndarray) -> np.ndarray:
    """The largest share of each block's bytes that equal the byte some distance before."""
    padded = np.concatenate((np.zeros(DISTANCES[-1], np.uint8), flat))
    best = np.zeros(len(flat) // BLOCK, np.int64)
    for distance in DISTANCES:
        same = (flat == padded[DISTANCES[-1] - distance : len(padded) - distance]) & (flat != 0)
        best = np.maximum(best, np.bitwise_count(same.view(np.uint64)).reshape(len(best), -1).sum(1))
    return best / BLOCK


def echo_inputs(rates: np.ndarray) -> np.ndarray:
    return np.column_stack((rates, np.maximum(0, rates - 0.5)))


def chunk_evidence(model: QualityModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Junk evidence of every chunk, and the first chunk of each text with the end.

    Chunk ``k`` is block ``k`` with the next one of its text (with itself at the end).
    """
    grid, filled, firsts = blocks(data, offsets)
    flat = grid.reshape(-1)
    pooled = np.maximum(responses(model, flat).reshape(len(grid), BLOCK // STRETCH, STRETCH, FILTERS).max(2), 0)
    used = np.maximum(1, -(-filled // STRETCH))
    live = np.arange(BLOCK // STRETCH) < used[:, None]
    sums = np.einsum("bsf,bs->bf", pooled, live.astype(np.float32))
    echo = echoes(flat) * BLOCK / np.maximum(filled, STRETCH)
    last = np.zeros(len(grid), bool)
    last[firsts[1:] - 1] = True
    after = np.where(last, np.arange(len(grid)), np.arange(1, len(grid) + 1))
    inputs = (sums + sums[after]) / (used + used[after])[:, None]
    rates = (echo + echo[after]) / 2
    return inputs @ model.weights + echo_inputs(rates) @ model.echo + model.intercept, firsts


def strongest_chunk(model: QualityModel, text: np.ndarray, size: int = LONG_BLOCKS) -> float:
    """The largest evidence in one long text, worked out for ``size`` blocks at a time.

    A chunk needs the block after its own two, where the last filter windows end, and the one before,
    for its echo; these are added to each part, so the parts give what the whole text would.
    """
    found = []
    for first in range(0, -(-len(text) // BLOCK), size):
        before = min(first, 1)
        part = text[(first - before) * BLOCK : (first + size + 2) * BLOCK]
        evidence, _ = chunk_evidence(model, part, np.array([0, len(part)]))
        found.append(evidence[before : before + size].max())
    return max(found)


def junk_evidence(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """The evidence of the strongest chunk of each text."""
    data, offsets = text_bytes(texts)
    out = np.zeros(len(texts))
    for a, b in slices(offsets):
        if offsets[b] - offsets[a] > LONG_BLOCKS * BLOCK:
            out[a] = strongest_chunk(model, data[offsets[a] : offsets[b]])
            continue
        evidence, firsts = chunk_evidence(model, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        out[a:b] = np.maximum.reduceat(evidence, firsts[:-1])
    return out


def fit_quality(texts: pa.Array, good: np.ndarray, seed: int = 7) -> QualityModel:
    """Train on labelled texts (1: good). In each round the strongest chunk of every text is
    found with the filters so far, and Adam steps fit the network to those chunks.

    With labels of one kind only, every text gets the same score on that side of one half.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS), np.zeros(2), 0.0
    )
    junk = 1.0 - np.asarray(good, float)
    if not 0 < junk.sum() < len(junk):
        model.weights[:] = 0
        model.intercept = 2.0 if len(junk) and junk[0] else -2.0
        return model
    data, offsets = text_bytes(texts)
    grid, filled, firsts = blocks(data, offsets)
    rates = echoes(grid.reshape(-1)) * BLOCK / np.maximum(filled, STRETCH)
    parts = [model.table, model.bias, model.weights, model.echo, np.zeros(1)]
    moments = [(np.zeros(p.shape), np.zeros(p.shape)) for p in parts]
    step = 0
    for turn in range(ROUNDS):
        if turn == 0:
            chosen = firsts[:-1] + (rng.random(len(junk)) * np.diff(firsts)).astype(np.int64)
        else:
            chosen = np.empty(len(junk), np.int64)
            for a, b in slices(offsets):
                evidence, at = chunk_evidence(model, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                chosen[a:b] = [firsts[a] + i + evidence[i:j].argmax() for i, j in zip(at, at[1:], strict=False)]
        after = np.minimum(chosen + 1, firsts[1:] - 1)
        pairs = np.concatenate((grid[chosen], grid[after]), 1)
        used = np.maximum(1, -(-np.column_stack((filled[chosen], filled[after])) // STRETCH))
        live = (np.arange(BLOCK // STRETCH) < used[:, :, None]).reshape(len(junk), -1)
        echo = echo_inputs((rates[chosen] + rates[after]) / 2)
        for _ in range(STEPS):
            step += 1
            pick = rng.integers(0, len(junk), BATCH)
            grads = _gradients(model, pairs[pick], live[pick] / live[pick].sum(1)[:, None], echo[pick], junk[pick])
            rate = 0.02 * (1 - turn / ROUNDS) + 0.002
            for part, grad, (m, v) in zip(parts, grads, moments, strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                part -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(part.dtype)
            model.intercept = float(parts[4][0])
    return model


def _gradients(model: QualityModel, pairs: np.ndarray, share: np.ndarray, echo: np.ndarray, junk: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss for chunks of two blocks; ``share`` weights the stretches."""
    n, stretches = share.shape
    found = responses(model, pairs.reshape(-1)).reshape(n, stretches, STRETCH, FILTERS)
    best = found.argmax(2)
    pooled = np.take_along_axis(found, best[:, :, None], 2)[:, :, 0]
    inputs = np.einsum("nsf,ns->nf", np.maximum(pooled, 0), share)
    evidence = inputs @ model.weights + echo @ model.echo + model.intercept
    error = (1 / (1 + np.exp(-np.clip(evidence, -30, 30))) - junk) / n
    back = error[:, None, None] * share[:, :, None] * model.weights * (pooled > 0)
    table = np.zeros(model.table.shape)
    padded = np.concatenate((pairs.reshape(-1), np.zeros(WIDTH, np.uint8)))
    at = (np.arange(n)[:, None] * stretches + np.arange(stretches))[:, :, None] * STRETCH + best
    which = np.broadcast_to(np.arange(FILTERS), at.shape)
    for k in range(WIDTH):
        np.add.at(table[k], (padded[at + k], which), back)
    return [table + 1e-5 * model.table, back.sum((0, 1)), inputs.T @ error + 1e-4 * model.weights, echo.T @ error, np.array([error.sum()])]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 junk to 1 good) and ``predicted`` (1 from 0.5 on) of every document.

    The whole text counts; null and empty texts are scored as one empty chunk. Repeated rows are
    scored row by row, and other columns are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = 1 / (1 + np.exp(np.clip(junk_evidence(model, batch.column("text")), -700, 700)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labels outside the held-out fold (fold 1 of 3) and score every document."""
    sample = training_sample(docs, labels, "quality", fold(3) != 1, TRAINING_ROWS, TRAINING_TEXT_BYTES).orderBy("doc_id", "text").toArrow()
    model = fit_quality(sample["text"].combine_chunks(), sample["label"].to_numpy())
    return score_quality(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")
