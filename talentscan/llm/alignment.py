"""Which tokens of two tokenizers cover the same text.

A model's knowledge can be carried over to another tokenizer only where their
tokens can be matched. Both cut the same bytes, so every token starts inside
some token of the other side: an as-of merge on byte positions finds it. The
merges of both directions together give every overlapping pair, and the places
where tokens of both sides start cut a text into groups that hold the same text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from talentscan.session import work_dir

#: Texts are aligned in slices of about this size; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
#: Id pairs that make up at least this share of all links, so at most 500,000, are sent to every task.
COMMON_SHARE = 1 / 500_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,times:int>>"


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary; strings of special tokens in a text are ordinary text."""

    def __init__(self, path: str) -> None:
        characters = _byte_characters()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["id"] for token in stored["added_tokens"]}
        vocabulary = {i: bytes(characters[c] for c in token) for token, i in stored["model"]["vocab"].items() if i not in special}
        self.token_bytes = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        ranks = {token: i for i, token in vocabulary.items()}
        self._fast = tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._path = path

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # white space so long that the faster encoder gives up
            whole = Tokenizer.from_file(self._path)
            whole.encode_special_tokens = True
            return np.array(whole.encode(text, add_special_tokens=False).ids)


class PieceTokenizer:
    """A sentence piece model; it puts a space before each text itself."""

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@cache
def _loaded(kind: type, path: str) -> tuple:
    """The tokenizer, the length of each token, and each token's number before a comma and before the end of a run."""
    tokenizer = kind(path)
    names = range(len(tokenizer.token_bytes))
    end = "|" if kind is ByteLevelTokenizer else ";"
    spelled = np.array([f"{i}," for i in names] + [f"{i}{end}" for i in names], object)
    return tokenizer, np.array([len(token) for token in tokenizer.token_bytes], np.int64), spelled


def _tokens(texts: Sequence[str], byte_level: ByteLevelTokenizer, pieces: PieceTokenizer) -> tuple[list, list]:
    """The ids of both sides for every text; none if the pieces do not give back its bytes, as byte-level tokens always do."""
    a_tokens, b_tokens = [], []
    for text in texts:
        b = pieces.encode(text) if text else []
        whole = b"".join(map(pieces.token_bytes.__getitem__, b)) == b" " + text.encode()
        a_tokens.append(byte_level.encode(" " + text).astype(np.int64) if whole else np.zeros(0, np.int64))
        b_tokens.append(np.array(b if whole else [], np.int64))
    return a_tokens, b_tokens


def _overlaps(a_start: np.ndarray, b_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of token numbers whose bytes overlap; positions run on from text to text, so each text is a range of its own."""
    a = pd.DataFrame({"at": a_start, "a": np.arange(len(a_start))})
    b = pd.DataFrame({"at": b_start, "b": np.arange(len(b_start))})
    covering_b = pd.merge_asof(a, b, on="at")
    covering_a = pd.merge_asof(b, a, on="at", allow_exact_matches=True)
    covering_a = covering_a[a_start[covering_a["a"].to_numpy()] != b_start]  # equal starts are in the other direction too
    return tuple(np.concatenate([covering_b[c].to_numpy(), covering_a[c].to_numpy()]) for c in ("a", "b"))


def _aligned_slice(texts: Sequence[str], byte_path: str, piece_path: str) -> list[pa.Array]:
    byte_level, a_sizes, a_spelled = _loaded(ByteLevelTokenizer, byte_path)
    pieces, b_sizes, b_spelled = _loaded(PieceTokenizer, piece_path)
    a_tokens, b_tokens = _tokens(texts, byte_level, pieces)
    n_a, n_b = (np.array([len(t) for t in tokens], np.int64) for tokens in (a_tokens, b_tokens))
    a, b = (np.concatenate([np.zeros(0, np.int64), *tokens]) for tokens in (a_tokens, b_tokens))
    document = np.repeat(np.arange(len(texts)), n_a)
    a_start, b_start = np.cumsum(a_sizes[a]) - a_sizes[a], np.cumsum(b_sizes[b]) - b_sizes[b]

    first_a, first_b = np.isin(a_start, b_start, assume_unique=True), np.isin(b_start, a_start, assume_unique=True)
    a_group, b_group = np.cumsum(first_a) - 1, np.cumsum(first_b) - 1
    a_in_group, b_in_group = np.bincount(a_group), np.bincount(b_group)
    order = np.concatenate([
        np.arange(len(a)) + (np.cumsum(b_in_group) - b_in_group)[a_group], np.arange(len(b)) + np.cumsum(a_in_group)[b_group]
    ])
    last_a, last_b = np.append(first_a[1:], True)[: len(a)], np.append(first_b[1:], True)[: len(b)]
    spelled = np.empty(len(order), object)
    spelled[order] = np.concatenate([a_spelled[a + len(a_sizes) * last_a], b_spelled[b + len(b_sizes) * last_b]])
    spelled, ends = spelled.tolist(), np.cumsum(n_a + n_b).tolist()
    groups = ["".join(spelled[start:end])[:-1] for start, end in zip([0, *ends], ends)]

    linked_a, linked_b = _overlaps(a_start, b_start)
    owner = document[linked_a]
    pairs, times = np.unique((owner * len(a_sizes) + a[linked_a]) * len(b_sizes) + b[linked_b], return_counts=True)
    pair_owner, pair = np.divmod(pairs, len(a_sizes) * len(b_sizes))
    links = pa.StructArray.from_arrays(
        [pa.array(values.astype(np.int32)) for values in (pair // len(b_sizes), pair % len(b_sizes), times)], ["a", "b", "times"]
    )
    borders = np.searchsorted(pair_owner, np.arange(len(texts) + 1))
    return [
        pa.array(n_a), pa.array(n_b), pa.array(np.bincount(document[first_a], minlength=len(texts))),
        pa.array(np.bincount(owner, minlength=len(texts))), pa.array(groups),
        pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), links),
    ]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = np.array([len(text) for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()])
    number = np.cumsum(sizes) // SLICE_BYTES
    borders = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    return ((start, end) for start, end in zip(borders, borders[1:]) if end > start)


def aligned(documents: DataFrame, byte_level: str, pieces: str, keep: Sequence[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with the alignment of its tokens.

    ``byte_level`` is the file of a byte-level BPE tokenizer, side A, which
    encodes the text with a space before it. ``pieces`` is that of a sentence
    piece model, side B. Every executor must be able to open both.

    ``groups`` writes the groups in text order, ids of A before those of B, as
    ``a1,a2|b1;a3|b2,b3``. ``links`` counts how often each pair of ids overlaps.
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are numbers of tokens, groups
    and overlaps. Kept columns of these names are replaced. Null and empty texts,
    and texts that one side does not give back byte by byte, have no tokens.
    """
    found = T.StructType.fromDDL(ALIGNED)
    kept = [c for c in keep if c not in found.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text_")
            for start, end in _slices(texts):
                columns = _aligned_slice([t or "" for t in texts[start:end].to_pylist()], byte_level, pieces)
                given = [batch.column(name).slice(start, end - start) for name in kept]
                yield pa.RecordBatch.from_arrays([*given, *columns], [*kept, *found.names])

    rows = documents.select(*kept, F.col(text_column).alias("text_"))
    return rows.mapInArrow(run, T.StructType([*[rows.schema[c] for c in kept], *found]))


def with_link_support(alignments: DataFrame) -> DataFrame:
    """Adds how well the corpus supports each document's links.

    An id pair's support is how often it is linked in all documents.
    ``count_sum`` adds up the support of the document's links, and ``n_best``
    counts those whose pair has the highest support of its B id, ties included.
    ``links`` are dropped.

    The alignments are written once to the shared checkpoint folder. Pairs that
    hold a stated share of all links are few, whatever the size of the corpus,
    and go to every task; only links of rarer pairs, which no single key
    dominates, are shuffled.
    """
    spark = alignments.sparkSession
    folder = work_dir(spark, "alignment")
    alignments.withColumn("row_", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    links = stored.select("row_", F.explode("links").alias("link")).select("row_", "link.*")
    pairs = links.groupBy("a", "b").agg(F.sum("times").alias("support"))
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    highest = pairs.groupBy("b").agg(F.max("support").alias("highest"))
    supported = pairs.join(highest, "b").select("a", "b", "support", (F.col("support") == F.col("highest")).alias("best"))

    common_from = (pairs.agg(F.sum("support")).first()[0] or 0) * COMMON_SHARE
    common = supported.filter(F.col("support") >= common_from)
    looked_up = links.join(F.broadcast(common), ["a", "b"], "left")  # at most 1 / COMMON_SHARE rows
    rare = looked_up.filter("support is null").select("row_", "a", "b", "times")
    rare = rare.join(supported.filter(F.col("support") < common_from), ["a", "b"])
    columns = ["row_", "times", "support", "best"]
    totals = looked_up.filter("support is not null").select(columns).union(rare.select(columns)).groupBy("row_").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("support")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    return stored.drop("links").join(totals, "row_", "left").drop("row_").withColumns(
        {name: F.coalesce(name, none) for name in ("n_best", "count_sum")}
    )
