"""Hashed byte n-grams of texts, and linear models over them.

A text's features are the shares of its n-grams that fall into each bucket, so
a linear score is the mean weight of its n-grams: one table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from talentscan.llm.words import PIECE_BYTES, utf8

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS


def buckets(codes: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram of ``size`` codes that begins at each position."""
    hashed = np.zeros(max(0, len(codes) - size + 1), np.uint32)
    for i in range(size):
        hashed = hashed * np.uint32(0x01000193) ^ codes[i : i + len(hashed)]
    return (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _codes(raw: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """The folded bytes of a text between two spaces."""
    return np.concatenate(([32], fold[raw], [32])).astype(np.uint32)


def features(column: pa.Array, fold: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets that occur in each text and their shares of its n-grams."""
    data, offsets = utf8(column)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        counts = np.zeros(BUCKETS)
        for at in range(start, end, PIECE_BYTES):
            counts += np.bincount(buckets(_codes(data[at : min(end, at + PIECE_BYTES)], fold), size), minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield found.astype(np.uint32), (counts[found] / max(1.0, counts.sum())).astype(np.float32)


def mean_weights(column: pa.Array, fold: np.ndarray, size: int, weights: np.ndarray) -> np.ndarray:
    """Row by row, the mean of ``weights`` (one row per bucket) over a text's n-grams."""
    data, offsets = utf8(column)
    means = np.zeros((len(offsets) - 1, weights.shape[1]))
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        total = 0
        for at in range(start, end, PIECE_BYTES):
            found = buckets(_codes(data[at : min(end, at + PIECE_BYTES)], fold), size)
            if len(found) > BUCKETS // 4:
                means[row] += np.bincount(found, minlength=BUCKETS) @ weights
            else:
                means[row] += weights[found].sum(axis=0, dtype=np.float64)
            total += len(found)
        means[row] /= max(1, total)
    return means


def train(rows: Sequence[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Logistic weights and offsets for each column of ``targets``, which may hold probabilities.

    Plain minibatch descent with per-weight step sizes, always in the same order.
    """
    order = np.random.default_rng(7)
    weights = np.zeros((BUCKETS, targets.shape[1]), np.float32)
    offsets = np.zeros(targets.shape[1])
    seen, seen_offsets = np.full_like(weights, 1e-8), np.full_like(offsets, 1e-8)
    for _ in range(passes):
        for batch in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 64)):
            at = np.concatenate([rows[i][0] for i in batch])
            values = np.concatenate([rows[i][1] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            for k in range(targets.shape[1]):
                margins = np.bincount(owner, values * weights[at, k], minlength=len(batch)) + offsets[k]
                errors = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - targets[batch, k]
                slope = np.bincount(at, values * errors[owner], minlength=BUCKETS) / len(batch)
                seen[:, k] += slope**2
                weights[:, k] -= 2.0 * slope / np.sqrt(seen[:, k])
                seen_offsets[k] += errors.mean() ** 2
                offsets[k] -= 0.1 * errors.mean() / np.sqrt(seen_offsets[k])
    return weights, offsets


def draw_limit(share: float) -> int:
    """The largest 64-bit hash that still falls into ``share`` of all hashes, however small the share is."""
    return -(2**63) + max(1, min(2**64, int(share * 2**64))) - 1
