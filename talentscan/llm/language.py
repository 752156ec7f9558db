"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary n-gram classifier per bit
says on which side of that bit a text lies, and the language whose codeword
costs least, bits weighted by how reliable their classifiers are, is chosen. As
codewords differ in several bits, single wrong classifiers do no harm.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscan.llm import grams

UNDETERMINED = "und"
#: Labelled texts that the classifiers are trained on, at most.
MAX_LABELLED = 6_000
GRAM_SIZE = 3
#: A text is ambiguous if the runner-up is at least this likely compared with the chosen language.
AMBIGUOUS_FROM = 0.5
#: Small letters stay, A-Z are lower-cased, other ASCII becomes a space.
_FOLD = np.array([c if chr(c).isalpha() or c > 127 else 32 for c in bytes(range(256)).lower()], np.uint8)


def codewords(count: int) -> np.ndarray:
    """Codewords of +1 and -1 for ``count`` languages, one per row.

    Up to five languages use every way to split them in two; more use the best
    of 200 seeded random codes by the smallest distance between two codewords.
    """
    if count <= 5:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(0, count - 1)) if -1 in rest]
        return np.array(splits or [(1,) * count]).T
    draw = np.random.default_rng(count)
    bits = int(np.ceil(10 * np.log2(count)))
    codes = (draw.choice((-1, 1), (count, bits)) for _ in range(200))
    return max(codes, key=lambda code: -int((code @ code.T - 2 * bits * np.eye(count)).max()))


@dataclass(frozen=True)
class LanguageModel:
    """Codewords of the languages, and weights, offset and reliability of each bit's classifier."""

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    trust: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """The share of belief in each language, by the weighted logistic loss of its codeword."""
        margins = grams.mean_weights(texts, _FOLD, GRAM_SIZE, self.weights) + self.offsets
        return self.decoded(margins)

    def decoded(self, margins: np.ndarray) -> np.ndarray:
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return belief / belief.sum(axis=1, keepdims=True)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(at.tobytes(), share.tobytes()) for at, share in grams.features(batch.column(0), _FOLD, GRAM_SIZE)]
        columns = [pa.array([row[i] for row in found], pa.binary()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(1), *columns], ["lang", "at", "share"])


def fit(labelled: DataFrame, key: Column, text_column: str = "text", language_column: str = "lang") -> LanguageModel | None:
    """Trains on rows with text and language; None if there are none.

    Above MAX_LABELLED rows, about as many of each language are drawn by the
    hash of ``key``, so a common language does not crowd out the others.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"), F.xxhash64(key).alias("draw"))
    rows = rows.filter("text is not null and lang is not null")
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    each = MAX_LABELLED / len(languages)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, grams.draw_limit(each / counts[lang]))])
    sample = rows.filter(F.col("draw") <= shares[F.col("lang")]).select("text", "lang")
    found = sorted(tuple(row) for row in sample.mapInArrow(_featured, "lang string, at binary, share binary").collect())
    if not found:
        raise RuntimeError("no text was drawn for training; is the key the same in most rows?")
    features = [(np.frombuffer(at, np.uint32), np.frombuffer(share, np.float32)) for _, at, share in found]
    code = codewords(len(languages))
    targets = (code[[languages.index(lang) for lang, _, _ in found]] + 1) / 2
    weights, offsets = grams.train(features, targets)
    margins = np.array([share @ weights[at] for at, share in features]) + offsets
    right = ((margins > 0) == (targets > 0.5)).mean(axis=0)
    trust = np.log(np.clip(right, 0.51, 0.999) / (1 - np.clip(right, 0.51, 0.999)))
    return LanguageModel(languages, code, weights, offsets, trust / trust.mean())


def identified(documents: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous`` to every row, from its whole text.

    Texts that are null or hold no letter are ``und`` with a score of 0, and so
    is every text without a model. Columns of those names are replaced.
    """
    added = T.StructType().add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column).fill_null("")
            known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            names, scores, doubts = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if model and known.any():
                chances = model.chances(texts)
                ranked = np.sort(chances, axis=1)
                scores = np.where(known, ranked[:, -1], 0.0)
                names = [model.languages[i] if k else UNDETERMINED for i, k in zip(chances.argmax(axis=1), known)]
                if chances.shape[1] > 1:
                    doubts = known & (ranked[:, -2] >= AMBIGUOUS_FROM * ranked[:, -1])
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added.names])

    rows = documents.drop(*added.names)
    return rows.mapInArrow(run, T.StructType([*rows.schema, *added]))
