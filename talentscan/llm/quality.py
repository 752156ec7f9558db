"""Text quality without hand-made labels.

Several rough heuristics vote on each text: good, bad or no opinion. Expectation
maximisation finds how accurate each heuristic is from how they agree, which
turns every pattern of votes into a probability. A linear scorer over hashed
n-grams of character shapes learns these probabilities, and then judges all
texts, also where the heuristics are silent or disagree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscan.llm import grams

#: Texts that the scorer is trained on, at most.
MAX_TRAINING = 6_000
GRAM_SIZE = 5
GOOD, SILENT, BAD = 1, 0, -1

#: Shapes: letters become a or A, digits 9; signs and whitespace stay.
_SHAPE = np.array(
    [97 if c > 127 or 97 <= c <= 122 else 65 if 65 <= c <= 90 else 57 if 48 <= c <= 57 else c for c in range(256)], np.uint8
)
_NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
_NOT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)


def _vote(value: float, good: tuple[float, float], bad: tuple[float, float]) -> int:
    """Good or bad if the value lies in that range (its end excluded), else no opinion."""
    return GOOD if good[0] <= value < good[1] else BAD if bad[0] <= value < bad[1] else SILENT


def votes(text: str | None) -> list[int]:
    """The opinions of all heuristics on a whole text; a text without words is bad to the first and nothing to the rest.

    They look at length, share of letters, share of capitals, mean length of
    words, share of the commonest word, and lines that end like sentences.
    """
    raw = text.encode() if text else b""
    found = raw.split()
    if not found:
        return [BAD, SILENT, SILENT, SILENT, SILENT, SILENT]
    letters = len(raw.translate(None, _NOT_LETTERS))
    solid = sum(map(len, found))
    commonest = Counter(found).most_common(1)[0][1] / len(found)
    lines = [line.rstrip() for line in raw.splitlines() if line.strip()]
    ended = sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines)
    return [
        _vote(len(found), (20, 1e12), (0, 4)),
        _vote(letters / solid, (0.92, 1.01), (0, 0.85)),
        _vote(len(raw.translate(None, _NOT_CAPITALS)) / max(1, letters), (0, 0.1), (0.3, 1.01)),
        _vote(solid / len(found), (3, 9), (12, 1e12)),
        _vote(commonest if len(found) >= 20 else 0.15, (0, 0.12), (0.25, 1.01)),
        _vote(ended, (0.8, 1.01), (0, 0.3)),
    ]


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and for good and bad texts how often each heuristic says bad, nothing or good."""

    good: float
    chances: np.ndarray  # class (bad, good), heuristic, vote + 1

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are good."""
        heuristics = np.arange(patterns.shape[1])
        logs = np.log(self.chances[:, heuristics, patterns + 1]).sum(axis=2) + np.log([[1 - self.good], [self.good]])
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))


def estimated_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Expectation maximisation over vote patterns and their counts, begun at the majority vote.

    Heuristics count as independent given the class. Every vote keeps a small
    prior count that leans to its own side, which also tells good from bad.
    """
    belief = np.clip(0.5 + patterns.sum(axis=1) / (2 * patterns.shape[1]), 0.05, 0.95)
    prior = np.array([[2.0, 1.0, 1.0], [1.0, 1.0, 2.0]])
    for _ in range(rounds):
        chances = np.empty((2, patterns.shape[1], 3))
        for side, weight in enumerate((counts * (1 - belief), counts * belief)):
            for vote in (BAD, SILENT, GOOD):
                chances[side, :, vote + 1] = weight @ (patterns == vote) + prior[side, vote + 1]
        chances /= chances.sum(axis=2, keepdims=True)
        model = VoteModel(float((counts @ belief + 1) / (counts.sum() + 2)), chances)
        belief = model.posterior(patterns)
    return model


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [votes(text.as_py()) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["votes"])


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(at.tobytes(), share.tobytes()) for at, share in grams.features(batch.column(0), _SHAPE, GRAM_SIZE)]
        opinions = [votes(text.as_py()) for text in batch.column(0)]
        columns = [pa.array(opinions, pa.list_(pa.int32())), *[pa.array([row[i] for row in found], pa.binary()) for i in (0, 1)]]
        yield pa.RecordBatch.from_arrays(columns, ["votes", "at", "share"])


def fit(documents: DataFrame, key: Column, text_column: str = "text") -> tuple[np.ndarray, np.ndarray] | None:
    """Weights and offset of the scorer; None without any text.

    All texts vote and count for the accuracies of the heuristics. The scorer
    is trained on about MAX_TRAINING texts, drawn by the hash of ``key``.
    """
    texts = documents.select(F.col(text_column).alias("text"), F.xxhash64(key).alias("draw"))
    texts = texts.filter("text is not null")
    patterns = texts.select("text").mapInArrow(_voted, "votes array<int>").groupBy("votes").count().collect()
    if not patterns:
        return None
    counts = np.array([row["count"] for row in patterns], float)
    model = estimated_accuracies(np.array([row.votes for row in patterns]), counts)
    sample = texts.filter(F.col("draw") <= grams.draw_limit(MAX_TRAINING / counts.sum())).select("text")
    rows = sorted(tuple(row) for row in sample.mapInArrow(_featured, "votes array<int>, at binary, share binary").collect())
    if not rows:
        raise RuntimeError("no text was drawn for training; is the key the same in most rows?")
    features = [(np.frombuffer(at, np.uint32), np.frombuffer(share, np.float32)) for _, at, share in rows]
    return grams.train(features, model.posterior(np.array([row[0] for row in rows]))[:, None])


def scored(documents: DataFrame, scorer: tuple[np.ndarray, np.ndarray] | None, text_column: str = "text") -> DataFrame:
    """Adds ``quality_score``, the probability that the whole text is good; 0 for null and blank texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column).fill_null("")
            found = np.zeros(len(texts))
            if scorer:
                margins = grams.mean_weights(texts, _SHAPE, GRAM_SIZE, scorer[0])[:, 0] + scorer[1][0]
                filled = np.array([bool(text.as_py().strip()) for text in texts], bool)
                found = np.where(filled, 1 / (1 + np.exp(-np.clip(margins, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "quality_score"])

    rows = documents.drop("quality_score")
    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("quality_score", T.DoubleType())]))
