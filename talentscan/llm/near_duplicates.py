"""Near-duplicate texts by SetSketch registers.

Each text becomes the set of its distinct word shingles, and each set a short
sketch. A register holds the exponentially spaced, truncated minimum of an
exponential variable over the set, so sketches of two sets merge by taking the
larger registers, and two sketches agree in a register about as often as their
sets overlap. Bands of registers bring likely pairs together, the joint
likelihood of two sketches drops the unlikely ones, and every remaining pair is
compared on its full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscan.llm.components import components
from talentscan.llm.words import mix, shingle_sets
from talentscan.session import checkpoint_root

#: Registers come in BANDS bands of BAND_SIZE. At a similarity of 0.85 a pair shares
#: no band with a probability of 7e-8, at 0.8 with 1.5e-5.
BANDS, BAND_SIZE = 28, 5
REGISTERS = BANDS * BAND_SIZE
#: Spacing of the register values, rate of the exponential variables, and largest register value.
BASE, RATE, TOP = 1.001, 20.0, 65_535
#: Estimates of the similarity scatter by 0.03; pairs estimated this far below the threshold are dropped.
SLACK = 0.17

#: Bytes kept of each shingle's hash when blocks of documents are compared, and documents on each side of a block.
SET_BYTES, BLOCK_ROWS = 5, 512

_U64 = np.uint64
_MULTIPLIERS = np.random.default_rng(9_021).integers(1, 2**63, REGISTERS, dtype=_U64) * _U64(2) + _U64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, 2**64 - 1, _U64)
    for start in range(0, len(shingles), 1024):
        part = shingles[None, start : start + 1024] * _MULTIPLIERS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    uniform = (least.astype(np.float64) + 0.5) / 2.0**64
    smallest = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def merged(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sketched sets."""
    return np.maximum(first, second)


def likely_similar(
    first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray, similarity: float
) -> np.ndarray:
    """Whether the most likely similarity of each pair of sketches is at least ``similarity``.

    Given the set sizes, the counts of larger, smaller and equal registers have
    a concave joint log-likelihood in the similarity, so its maximum lies above
    a value exactly where its slope there is positive.
    """
    above = (first > second).sum(axis=1)
    below = (first < second).sum(axis=1)
    equal = first.shape[1] - above - below
    u = n_first / (n_first + n_second)
    v = 1 - u
    scale = (BASE - 1) / BASE
    only_first = np.maximum(u - v * similarity, 1e-12)
    only_second = np.maximum(v - u * similarity, 1e-12)

    def chance(x):
        return -np.log1p(-x * scale) / np.log(BASE)

    def slope(x):
        return scale / ((1 - x * scale) * np.log(BASE))

    p, q = chance(only_first), chance(only_second)
    dp, dq = -v * slope(only_first), -u * slope(only_second)
    return above * dp / p + below * dq / q - equal * (dp + dq) / np.maximum(1 - p - q, 1e-12) >= 0


def _sketched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n": [], "sum": [], "fold": [], "registers": []}
            for found in shingle_sets(batch.column(1), width):
                out["n"].append(len(found))
                scrambled = mix(found + _U64(1))
                out["sum"].append(int(found.sum(dtype=_U64).astype(np.int64)))
                out["fold"].append(int(np.bitwise_xor.reduce(scrambled).astype(np.int64)) if len(found) else 0)
                out["registers"].append(sketch(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(out["n"], pa.int64()),
                    pa.array(out["sum"], pa.int64()),
                    pa.array(out["fold"], pa.int64()),
                    pa.array(out["registers"], pa.binary()),
                ],
                ["id", "n", "sum", "fold", "registers"],
            )

    return run


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every band of every sketch, with the hash of the band's registers."""
    salts = mix(np.arange(1, BANDS + 1, dtype=_U64))
    for batch in batches:
        if not batch.num_rows:
            continue
        registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, BANDS, BAND_SIZE)
        keys = np.tile(salts, (len(registers), 1))
        for i in range(BAND_SIZE):
            keys = mix(keys + registers[:, :, i])
        ids, sizes = (np.repeat(batch.column(name).to_numpy(), BANDS) for name in ("id", "n"))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, sizes, keys.ravel().view(np.int64))], ["id", "n", "band"])


def _estimated(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = (
                np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for name in ("registers_a", "registers_b")
            )
            sizes = [batch.column(name).to_numpy().astype(float) for name in ("n_a", "n_b")]
            likely = likely_similar(first, second, *sizes, similarity)
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    return run


def _compared(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_text, last_set = None, None, None
        for batch in batches:
            keep = []
            ids = batch.column("a").to_pylist()
            texts = batch.column("text_a")
            for i, other in enumerate(shingle_sets(batch.column("text_b"), width)):
                if ids[i] != last or not texts[i].equals(last_text):
                    last, last_text, last_set = ids[i], texts[i], next(shingle_sets(texts.slice(i, 1), width))
                both = np.concatenate((last_set, other))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _packed(width: int):
    """Each text's shingle hashes, cut to SET_BYTES and joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes() for found in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _block_links(percent: int):
    """Links between the outsiders and the members of one pair of blocks, by exact counts of shared shingles."""

    def run(block: pa.Table) -> pa.Table:
        ids, parts, asked = (block.column(name).to_numpy() for name in ("id", "part", "asked"))
        raw = block.column("shingles").to_pylist()
        sizes = np.array([len(x) // SET_BYTES for x in raw])
        hashes = np.zeros((sizes.sum(), 8), np.uint8)
        hashes[:, :SET_BYTES] = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, SET_BYTES)
        _, columns, counts = np.unique(hashes.view(_U64)[:, 0], return_inverse=True, return_counts=True)
        owners = np.repeat(np.arange(len(sizes)), sizes)
        repeated = counts > 1
        owners, columns = owners[repeated[columns]], (np.cumsum(repeated) - 1)[columns[repeated[columns]]]
        order = np.argsort(columns, kind="stable")
        owners, columns = owners[order], columns[order]
        outside, inside = np.flatnonzero(asked), np.flatnonzero(~asked)
        shared = np.zeros((len(outside), len(inside)), np.float32)
        for start in range(0, int(repeated.sum()), 4096):
            span = slice(*np.searchsorted(columns, (start, start + 4096)))
            held = np.zeros((len(sizes), 4096), np.float32)
            held[owners[span], columns[span] - start] = 1
            shared += held[outside] @ held[inside].T
        union = sizes[outside][:, None] + sizes[inside][None, :] - shared
        linked = (100 * shared >= percent * union) & (parts[outside][:, None] != parts[inside][None, :])
        a, b = np.nonzero(linked)
        return pa.table({"a": ids[outside][a], "b": ids[inside][b]})

    return run


def _links_between(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between different components inside the same band.

    Members outside a band's main component are compared with all its members,
    in blocks of about BLOCK_ROWS on either side, so no pair becomes a row
    unless it is a link, and no task holds more than two blocks.
    """
    outside = F.col("part") != F.col("main")
    blocks = placed.groupBy("band").agg(
        F.ceil(F.count_if(outside) / BLOCK_ROWS).cast("int").alias("outside_blocks"),
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("all_blocks"),
    )
    rows = placed.join(blocks, "band").join(sets, "id")

    def dealt(side: DataFrame, asked: bool) -> DataFrame:
        own, other = ("outside_blocks", "all_blocks") if asked else ("all_blocks", "outside_blocks")
        row, column = ("i", "j") if asked else ("j", "i")
        return side.select(
            "band", "id", "part", "shingles", F.lit(asked).alias("asked"),
            F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(row),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(column),
        ).select("band", "i", "j", "id", "part", "shingles", "asked")

    met = dealt(rows.filter(outside), True).union(dealt(rows, False))
    return met.groupBy("band", "i", "j").applyInArrow(_block_links(percent), "a long, b long").distinct()


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if the sets of their distinct shingles of
    ``width`` words overlap by at least ``percent`` percent of their union.
    Returns, per distinct id, ``id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable over links.

    A text with fewer than ``width`` words has them all as its one shingle. A
    document without words or text is linked with nothing. Rows that share an
    id count as one document with the union of its rows' links; rows without an
    id are left out.

    Documents with equal sets are merged before any pair is built. Within a
    band, every document first meets only the smallest id of its bucket, so a
    huge group of copies costs one pair per document. Only buckets that still
    hold more than one component after that are searched further, and there
    only documents outside the bucket's main component meet the others.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.filter("id is not null")
    schema = "id long, n long, sum long, fold long, registers binary"
    sketches = texts.mapInArrow(_sketched(width), schema).checkpoint()

    filled = sketches.filter("n > 0")
    alike = filled.groupBy("n", "sum", "fold").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.min_by("registers", "id").alias("registers")
    )
    alike = alike.checkpoint()
    copies = alike.filter("first <> last").select("n", "sum", "fold", "first")
    equal = filled.join(copies, ["n", "sum", "fold"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    nodes = alike.select(F.col("first").alias("id"), "n", "registers")

    rows = nodes.mapInArrow(_banded, "id long, n long, band long")
    heads = rows.groupBy("band").agg(F.min(F.struct("id", "n")).alias("head"), F.max("id").alias("last"))
    heads = heads.filter("head.id <> last").select("band", F.col("head.id").alias("head"), F.col("head.n").alias("n_head"))
    shared = rows.join(heads, "band").checkpoint()
    # Only these texts are compared, so the others are moved no further than this.
    texts = texts.join(shared.select("id").distinct(), "id", "left_semi").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs of ids ``a`` and ``b`` whose sets are similar enough."""
        side = nodes.select("id", "n", "registers")
        pairs = pairs.distinct()
        for name in ("b", "a"):
            pairs = pairs.join(side.select(*[F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in side.columns]), name)
        likely = pairs.mapInArrow(_estimated(percent / 100 - SLACK), "a long, b long").checkpoint()
        for name in ("b", "a"):
            likely = likely.join(texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}")), name)
        return likely.mapInArrow(_compared(width, percent), "a long, b long")

    def possible(a: str, b: str):
        """The smaller set of a linked pair holds at least the given share of the larger one."""
        return F.expr(f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})")

    near_heads = shared.filter("id <> head").filter(possible("n", "n_head"))
    links = equal.union(linked(near_heads.select(F.col("head").alias("a"), F.col("id").alias("b")))).checkpoint()
    found = components(links)

    placed = shared.join(found, "id", "left").select("band", "id", F.coalesce("component", "id").alias("part"))
    open_bands = placed.groupBy("band").agg(F.min("part").alias("main"), F.max("part").alias("other")).filter("main <> other")
    placed = placed.join(open_bands.select("band", "main"), "band").checkpoint()
    sets = texts.join(placed.select("id").distinct(), "id").mapInArrow(_packed(width), "id long, shingles binary")
    links = links.union(_links_between(placed, sets, percent))
    found = components(links)

    sizes = sketches.groupBy("id").agg(F.max("n").alias("n_shingles"))
    return sizes.join(found, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
