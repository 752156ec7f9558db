"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

Each benchmark text contributes every run of ten consecutive words as a test
string. A shift table over blocks of three words tells how far the search may
jump when the block under it ends no test string early enough; most of a clean
document is skipped that way. Where the shift is zero, the bucket of test
strings that end in the block is compared directly with the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word is a run of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased.
_TO_WORDS = bytes(
    c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in bytes(range(256)).lower()
)
BLOCK = 3
#: The test strings live in every task, where a megabyte of text takes about 115 megabytes of memory.
MAX_BENCHMARK_BYTES = 8_000_000


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for a null."""
    return text.translate(_TO_WORDS).split() if text else []


class Matcher:
    """Shift table and suffix buckets for test strings of one length in words."""

    def __init__(self, strings: dict[tuple[bytes, ...], set[int]], length: int) -> None:
        self.length = length
        self.block = min(BLOCK, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets = defaultdict(list)
        for string, owners in strings.items():
            for end in range(self.block, length + 1):
                block = string[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.jump), length - end)
            self.buckets[string[-self.block :]].append((string, owners))

    def search(self, text: Sequence[bytes]) -> Iterator[tuple[int, int, set[int]]]:
        """First word, end and owners of every occurrence, from left to right."""
        shifts, block, jump, length = self.shifts, self.block, self.jump, self.length
        end, last = length, len(text)
        while end <= last:
            suffix = tuple(text[end - block : end])
            shift = shifts.get(suffix, jump)
            if shift:
                end += shift
                continue
            found = tuple(text[end - length : end])
            for string, owners in self.buckets[suffix]:
                if string == found:
                    yield end - length, end, owners
            end += 1


def matchers(items: Sequence[tuple[str | None, str | None]], width: int) -> tuple[list[Matcher], list[str | None]]:
    """Matchers for all runs of ``width`` words of the items, one per length, and the item ids they refer to.

    An item of fewer words, but not none, is one test string of its own length.
    """
    strings: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for owner, (_, text) in enumerate(items):
        found = words(text.encode() if text else None)
        length = min(width, len(found))
        for start in range(len(found) - length + 1 if length else 0):
            strings[length][tuple(found[start : start + length])].add(owner)
    return [Matcher(group, length) for length, group in strings.items()], [item for item, _ in items]


def _searched(all_matchers: list[Matcher], item_ids: list[str | None], text_column: str, kept: Sequence[str]):
    def hits(text: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        spans, owners = [], set()
        for matcher in all_matchers:
            for start, end, found in matcher.search(text):
                owners |= found
                if spans and start <= spans[-1][1] and spans[-1][0] <= start:
                    spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                else:
                    spans.append((start, end))
        joined = []
        for start, end in sorted(spans):
            if joined and start <= joined[-1][1]:
                joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
            else:
                joined.append((start, end))
        return joined, owners

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for value in batch.column(text_column).cast(pa.large_binary()):
                text = words(value.as_py())
                found, owners = hits(text)
                counts.append(len(text))
                spans.append([{"start": start, "end": end} for start, end in found])
                items.append(sorted({item_ids[i] for i in owners} - {None}))
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(name) for name in kept],
                    pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                    pa.array(items, pa.list_(pa.string())),
                ],
                [*kept, "n_words", "spans", "items"],
            )

    return run


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] | None = None,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    width: int = 10,
) -> DataFrame:
    """Where benchmark passages occur in each document.

    Returns every row of ``documents`` with the columns ``keep`` (all, by
    default), ``n_words``, ``spans`` (runs of words inside occurrences, as
    ``start`` and ``end`` positions, joined where they touch) and ``items``
    (sorted ids, as text, of the benchmark rows whose passages occur); columns
    of those names are replaced. Null and empty texts have no words on either
    side. Items without an id count towards the spans only.

    Documents are read once and never shuffled. The benchmark is a fixed
    evaluation set and is sent to every task; beyond MAX_BENCHMARK_BYTES of text
    the job refuses to start, and should be run over parts of the benchmark.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; at most {MAX_BENCHMARK_BYTES} fit in a task")
    found = T.StructType.fromDDL("n_words long, spans array<struct<start:long,end:long>>, items array<string>")
    kept = [c for c in (documents.columns if keep is None else keep) if c not in found.names]
    search = _searched(*matchers([tuple(row) for row in items.collect()], width), text_column, kept)
    rows = documents.select(*dict.fromkeys([*kept, text_column]))
    return rows.mapInArrow(search, T.StructType([*[rows.schema[c] for c in kept], *found]))


def hit_words(spans: str = "spans") -> Column:
    """The number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
