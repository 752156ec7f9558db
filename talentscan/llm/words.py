"""Words and word shingles of Arrow text columns, hashed in bulk with numpy.

These helpers run inside Spark tasks. They work on the UTF-8 bytes of a whole
Arrow batch, in pieces of bounded size, so a very long text needs no more
memory than its own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
WHITESPACE = b" \t\n\x0b\x0c\r"

_U64 = np.uint64
_random = np.random.default_rng(20_240_131)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=_U64) * _U64(2) + _U64(1)
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SOLID = np.ones(256, bool)
_SOLID[list(WHITESPACE)] = False
_VALUES = np.where(_SOLID, _BYTE_VALUES[_LOWER], _U64(0))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 2 * PIECE_BYTES), base, _U64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 2 * PIECE_BYTES:
            _powers[base] = table
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its offsets; a null has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE_BYTES that cut only at whitespace or between texts."""
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        cut = min(end, start + PIECE_BYTES)
        while cut < end:
            border = int(offsets[np.searchsorted(offsets, cut)])
            spaces = np.flatnonzero(~_SOLID[data[cut : min(border, cut + PIECE_BYTES)]])
            if len(spaces):
                cut += int(spaces[0])
                break
            if border <= cut + PIECE_BYTES:
                cut = border
                break
            cut += PIECE_BYTES
        yield start, cut
        start = cut


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (A-Z lower-cased, split at ASCII whitespace), and where each text's words begin.

    The second array has one entry more than there are texts: text ``i`` owns
    the hashes from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    data, offsets = utf8(column)
    inverse = pow(_STEP, -1, 2**64)
    hashes, at = [], []
    for start, end in _pieces(data, offsets):
        piece = data[start:end]
        solid = _SOLID[piece]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        borders = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)] - start
        begins[borders] = solid[borders]
        first = np.flatnonzero(begins)
        if not len(first):
            continue
        sums = np.add.reduceat(_VALUES[piece] * _power_table(_STEP, len(piece)), first)
        hashes.append(mix(sums * _power_table(inverse, len(piece))[first]))
        at.append(first + start)
    if not hashes:
        return np.zeros(0, _U64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(at), offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words, but not none, has its whole sequence as its one
    shingle. A text without words, and a null, have an empty set.
    """
    words, bounds = hashed_words(column)
    factor = _U64(0xD6E8FEB86659FD93)
    runs = np.zeros(max(0, len(words) - width + 1), _U64)
    for i in range(width):
        runs = runs * factor + words[i : i + len(runs)]
    runs = mix(runs)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            found = np.sort(runs[start : end - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > start:
            whole = end - start
            for word in words[start:end].tolist():
                whole = (whole * int(factor) + word) % 2**64
            yield mix(np.array([whole], _U64))
        else:
            yield np.zeros(0, _U64)
