"""Variational inference of topics for batches of documents, with numpy inside the tasks.

Documents of similar length are laid side by side, so that one matrix product serves hundreds of them.
A document leaves the batch as soon as its topic shares have settled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

# Cells of documents, padding included, that are worked on at once.
BATCH_CELLS = 1 << 17
# Mean change of a document's topic weights at which they count as settled.
SETTLED = 1e-3
# Steps among which every second one is extrapolated, and by how much at most.
STRETCHED = 2000
MOST_STRETCH = 1000.0


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function, for positive values."""
    return np.vectorize(math.lgamma, otypes=[float])(x)


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for positive values."""
    below = sum(1 / (x + i) for i in range(6))
    x = x + 6
    s = 1 / (x * x)
    return np.log(x) - 0.5 / x - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s * (1 / 240 - s / 132)))) - below


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of :func:`digamma`, for positive values."""
    below = sum(1 / (x + i) ** 2 for i in range(6))
    x = x + 6
    s = 1 / (x * x)
    return 1 / x + s / 2 + s / x * (1 / 6 - s * (1 / 30 - s * (1 / 42 - s * (1 / 30 - s * 5 / 66)))) + below


def expected_log(weights: np.ndarray) -> np.ndarray:
    """The expected logarithm of the shares drawn from each row's Dirichlet distribution."""
    return digamma(weights) - digamma(weights.sum(-1, keepdims=True))


def batches(starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents by length as rows of padded arrays: their places, terms and counts (0 in the padding).

    The cells of document i are those from ``starts[i]`` up to ``starts[i + 1]``.
    """
    lengths = np.diff(starts)
    order = np.argsort(lengths, kind="stable")[::-1]
    first = 0
    while first < len(order):
        width = max(1, lengths[order[first]])
        docs = order[first : first + max(1, BATCH_CELLS // width)]
        cell = starts[docs][:, None] + np.arange(width)
        inside = np.arange(width) < lengths[docs][:, None]
        cell = np.where(inside, cell, 0)
        yield docs, np.where(inside, terms[cell], 0), np.where(inside, counts[cell], 0.0)
        first += len(docs)


def infer(topics: np.ndarray, prior: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The topic weights of a batch of documents, and each cell's count over its expected share.

    ``topics`` holds the exponential of the expected log probability of each term, by topic. While topics
    are still alike, plain steps towards the solution are tiny and take a thousand rounds, so every
    second step is extrapolated from the last two (squared extrapolation). Extrapolation ends after
    ``STRETCHED`` steps, as plain steps alone are sure to settle.
    """
    weights, ratios = np.empty((len(terms), len(prior))), np.empty(counts.shape)
    left, used, count = np.arange(len(terms)), np.take(topics, terms, axis=1).swapaxes(0, 1), counts
    now = prior + counts.sum(1, keepdims=True) / len(prior)
    before, step = now, 0
    while len(left):
        shares = np.exp(expected_log(now))
        ratio = count / ((shares[:, None] @ used)[:, 0] + 1e-100)
        new = prior + shares * (used @ ratio[:, :, None])[:, :, 0]
        moving = np.abs(new - now).mean(1) > SETTLED
        if moving.sum() <= 0.8 * len(left):
            weights[left[~moving]], ratios[left[~moving]] = now[~moving], ratio[~moving]
            left, used, count, before, now, new = (x[moving] for x in (left, used, count, before, now, new))
        step += 1
        if step % 2 or step > STRETCHED:
            before, now = now, new
            continue
        first = now - before
        bend = new - now - first
        stretch = np.sqrt((first**2).sum(1, keepdims=True) / np.maximum((bend**2).sum(1, keepdims=True), 1e-300))
        stretch = np.clip(stretch, 1, MOST_STRETCH)
        now = np.maximum(before + 2 * stretch * first + stretch**2 * bend, prior)
    return weights, ratios
