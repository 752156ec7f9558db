"""Toxic texts by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts, accents, digits and
signs that stand for letters all become the plain letter, so that disguised
spellings match. The lexicon holds beginnings of words, weighted by how much
more often toxic texts contain them. Terms that harmless texts use now and then
count only beyond what such texts of the same length hold. The matched weight is
normalised by the length of the text, and matches inside exception phrases do
not count.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscan.llm.grams import draw_limit
from talentscan.session import checkpoint_root

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("абвсԁеғɡһіјкӏмпоԛрѕтуԝхαβεικνορτυχω", "abbcdefghijklmnoqpstywxabeiknoptuxw"))
#: Digits and signs written for letters; 1, ! and | stand for i as well as l, so l folds to i too.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i"}
#: Harmless phrases that contain words of abuse.
EXCEPTIONS = ("clown fish", "trash can", "trash bag", "trash collection")
#: Labelled texts that the lexicon is learned from, at most, and the terms it keeps.
MAX_LABELLED, MAX_TERMS = 20_000, 10_000
SHORTEST, LONGEST = 3, 12
#: A clear term occurs in at least this many toxic texts for each other one.
CLEAR_FROM = 50


def _folded_character(code: int) -> str:
    if unicodedata.category(chr(code)) in ("Mn", "Me", "Cf"):
        return ""  # separate accents and invisible characters belong to the word around them
    plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)).lower()
    return "".join(SUBSTITUTES.get(c, c) for c in (HOMOGLYPHS.get(c, c) for c in plain)) or " "


class _Folding(dict):
    """Folds each character when it is first met."""

    def __missing__(self, code: int) -> str:
        folded = self[code] = _folded_character(code)
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The text in small plain letters, with look-alikes and substitutes undone."""
    return text.translate(_FOLDING)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of folded word beginnings, exception phrases, and the logistic scale of the evidence.

    ``background`` is the weight a character that harmless texts collect from
    terms that are not in ``clear``.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str]
    offset: float = -2.0
    slope: float = 1.0
    clear: Collection[str] = frozenset()
    background: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        built = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            built.add_word(term, (len(term), weight, term in self.clear))
        for phrase in self.exceptions:
            built.add_word(fold(phrase), (len(phrase), None, False))
        built.make_automaton()
        return built

    def evidence(self, clear: float, doubtful: float, length: int) -> float:
        """The matched weight beyond the background over the length of the text, on a slowly growing scale of length."""
        return (clear + max(0.0, doubtful - self.background * length)) / (1 + math.log1p(length / 1000))

    def chance(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.offset + self.slope * evidence))))


def matched(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float, int]:
    """The weight of all words matched by clear terms and by others, and the length of the text."""
    if not text or not len(automaton):
        return 0.0, 0.0, len(text or "")
    folded, found, excused = fold(text), {}, []
    for end, (length, weight, clear) in automaton.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalpha():
            continue
        if weight is None:
            excused.append((start, end))
        else:
            found[start] = max((weight, clear), found.get(start, (0.0, False)))
    for start, end in excused:
        found = {at: match for at, match in found.items() if not start <= at <= end}
    clear, doubtful = (sum(weight for weight, is_clear in found.values() if is_clear == kind) for kind in (True, False))
    return float(clear), float(doubtful), len(text)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, in how many toxic and other texts each word beginning occurs."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            cleaned = "".join(c if c.isalpha() else " " for c in fold(text or ""))
            seen = set()
            for word in set(cleaned.split()):
                for size in range(SHORTEST, min(LONGEST, len(word)) + 1):
                    seen.add(word[:size])
            counts[label].update(seen)
            counts[label][""] += 1
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(terms, pa.string()), *[pa.array([counts[y][t] for t in terms], pa.int64()) for y in (1, 0)]]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "other"])


def _occurring(candidates: ToxicityModel):
    """The candidate terms that occur in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = candidates.automaton()
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                folded = fold(text)
                ends = automaton.iter(folded) if len(automaton) else ()
                spans = ((end - length + 1, end + 1) for end, (length, *_) in ends)
                found.append(sorted({folded[a:b] for a, b in spans if not a or not folded[a - 1].isalpha()}))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["terms"])

    return run


def _covering(weights: Mapping[str, float], texts: Sequence[Sequence[str]], clear: Collection[str]) -> dict[str, float]:
    """Picks all clear terms, then others greedily: each time the one that explains most texts without a picked term, by weight.

    A term must explain three texts, or one if it occurs in many. A clear term
    is left out only if longer ones that begin with it explain its texts.
    """
    holding: dict[str, set[int]] = {term: set() for term in weights}
    for i, terms in enumerate(texts):
        for term in terms:
            holding[term].add(i)
    enough, common = max(3, len(texts) // 300), max(10, len(texts) // 20)
    frequent = {term for term, texts_with in holding.items() if len(texts_with) >= common}
    picked: dict[str, float] = {}
    explained: set[int] = set()
    by_longer: dict[str, set[int]] = defaultdict(set)
    for term in sorted(frequent.intersection(clear), key=lambda term: (-len(term), term)):
        if len(holding[term] - by_longer[term]) >= enough:
            picked[term] = weights[term]
            explained |= holding[term]
            for size in range(SHORTEST, len(term)):
                by_longer[term[:size]] |= holding[term]
    holding = {term: left for term, texts_with in holding.items() if (left := texts_with - explained)}
    while holding:
        best = max(holding, key=lambda term: (len(holding[term]) * weights[term] ** 2, len(term), term))
        covered = set(holding.pop(best))
        if len(covered) < enough and best not in frequent:
            continue
        picked[best] = weights[best]
        for term in list(holding):
            holding[term] -= covered
            if not holding[term]:
                del holding[term]
    return picked


def _matches(model: ToxicityModel):
    """What ``matched`` finds in each text, with the text's label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [matched(text.as_py(), automaton) for text in batch.column(0)]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.float64(), pa.float64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["clear", "doubtful", "length", "label"])

    return run


def fit(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> ToxicityModel:
    """Learns the lexicon and the logistic scale from documents labelled 1 (toxic) or 0.

    Other labels and null texts are left out. Above MAX_LABELLED labels, about
    that many are drawn by the hash of their id, before any text is read. Terms
    need a clearly positive weight: two standard errors above 1.5. Frequent ones
    that other texts hardly ever hold are all kept. Of the rest, only those that
    explain toxic texts not explained by a stronger term are kept, so chance
    companions of real abuse, as in copies of one text, drop out.
    """
    checkpoint_root(documents.sparkSession)
    labels = labels.filter(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("int").alias("label"))
    labels = labels.filter(F.xxhash64(id_column) <= draw_limit(MAX_LABELLED / max(1, labels.count())))
    # About MAX_LABELLED rows of two numbers: small enough for every task.
    sample = documents.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(labels), id_column)
    sample = sample.filter("text is not null").select("text", "label").checkpoint()
    counts = sample.mapInArrow(_beginnings, "term string, toxic long, other long").groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).filter("toxic > 0 or term = ''").checkpoint()
    totals = counts.filter("term = ''").first()
    if totals is None or not totals.toxic or not totals.other:
        return ToxicityModel({}, EXCEPTIONS)
    weight = F.ln((F.col("toxic") + 0.5) / (totals.toxic + 1.0)) - F.ln((F.col("other") + 0.5) / (totals.other + 1.0))
    doubt = 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    strong = counts.filter(F.col("term") != "").filter(F.col("toxic") >= max(4, totals.toxic // 200))
    strong = strong.withColumn("weight", weight).filter(F.col("weight") - doubt > 1.5)
    strong = strong.orderBy(F.desc("weight"), "term").limit(MAX_TERMS).collect()
    found = {row.term: row.weight for row in strong}
    clear = frozenset(row.term for row in strong if row.toxic >= CLEAR_FROM * row.other)
    toxic_rows = sample.filter("label = 1").select("text").mapInArrow(_occurring(ToxicityModel(found, ())), "terms array<string>")
    terms = _covering(found, [row.terms for row in toxic_rows.collect()], clear)
    proven = frozenset(row.term for row in strong if row.term in clear and row.toxic >= CLEAR_FROM)
    model = ToxicityModel(terms, EXCEPTIONS, clear=proven.intersection(terms))
    # About MAX_LABELLED rows of four numbers.
    rows = sample.mapInArrow(_matches(model), "clear double, doubtful double, length long, label int").collect()
    return _scaled(replace(model, background=_background(rows)), rows)


def _background(rows: Sequence[tuple[float, float, int, int]]) -> float:
    """The weight a character that doubtful terms have in the harmless texts that hold any.

    Texts without them are left out: they may be in languages that lack these
    terms, and would thin out the rate of the languages that have them.
    """
    holders = [(doubtful, length) for _, doubtful, length, label in rows if not label and doubtful]
    return sum(weight for weight, _ in holders) / max(1, sum(length for _, length in holders))


def _scaled(model: ToxicityModel, rows: Sequence[tuple[float, float, int, int]]) -> ToxicityModel:
    """Fits offset and slope to the matches and labels of texts by damped Newton steps."""
    x, y = np.array([[model.evidence(*found), label] for *found, label in rows], float).T
    inputs, beta = np.stack([np.ones_like(x), x]), np.array([-2.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ inputs, -30, 30)))
        gradient = inputs @ (y - p) - np.array([0.0, 1e-2]) * beta
        curvature = (inputs * (p * (1 - p))) @ inputs.T + np.diag([1e-3, 1e-2])
        beta = beta + np.clip(np.linalg.solve(curvature, gradient), -1, 1)
    return replace(model, offset=float(beta[0]), slope=float(max(beta[1], 0.0)))


def with_evidence(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Adds ``evidence`` (normalised weight of the matched terms) and ``score`` (chance that the text is toxic).

    Null, empty and unmatched texts have no evidence and get the lowest score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [model.evidence(*matched(text.as_py(), automaton)) for text in batch.column(text_column)]
            columns = [*batch.columns, pa.array(found, pa.float64()), pa.array([model.chance(x) for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "evidence", "score"])

    rows = documents.drop("evidence", "score")
    schema = T.StructType([*rows.schema, T.StructField("evidence", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)
