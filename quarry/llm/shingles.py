"""Word and shingle hashes of whole Arrow batches, computed with NumPy.

A batch of texts is one byte buffer, so words are found and hashed for all of
its documents at once.  Words are maximal runs of bytes other than the ASCII
white space characters (space and 0x09-0x0D); A-Z count as a-z.  Hashes are 64
bit, depend only on the words, and agree on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed in one go; temporary arrays take about 60 times as much memory.
SEGMENT_BYTES = 1 << 19

# Text bytes that a task works on at a time, so that its memory doesn't depend on the batches it gets.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    code = np.arange(256, dtype=np.uint64)
    code[65:91] += np.uint64(32)
    blank = np.zeros(256, dtype=bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    return mix(code + np.uint64(1)), blank


_VALUE, _BLANK = _byte_tables()
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; kept for usual lengths."""
    if len(_POWERS.get("up", ())) >= n:
        return _POWERS["up"][:n], _POWERS["down"][:n]
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    if n <= 2 * SEGMENT_BYTES:
        _POWERS["up"], _POWERS["down"] = out
    return out[0], out[1]


def text_slices(batch: pa.RecordBatch, column: int | str) -> Iterator[pa.RecordBatch]:
    """The batch in stretches of rows with about SLICE_BYTES in a text column; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, side="right")))
        yield batch.slice(at, end - at)
        at = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its rows.

    Null rows count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _segments(data: np.ndarray, offsets: np.ndarray, blank_bytes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about SEGMENT_BYTES that end where a word cannot go on."""
    at, n = 0, len(data)
    while at < n:
        end = min(n, at + SEGMENT_BYTES)
        while end < n:
            row = offsets[np.searchsorted(offsets, end)]      # next start of a row
            gap = np.flatnonzero(blank_bytes[data[end:min(row, end + SEGMENT_BYTES)]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(int(row), end + SEGMENT_BYTES)
            if end == row:
                break
        yield at, end
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, blank_bytes: np.ndarray = _BLANK,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per row the index of its first word (n + 1 values).

    ``blank_bytes`` marks the 256 byte values that separate words.  With
    ``prefixes``, a matrix has a column for the word and one for each prefix of
    so many bytes.
    """
    hashes, starts = [], []
    for lo, hi in _segments(data, offsets, blank_bytes):
        part = data[lo:hi]
        blank = blank_bytes[part]
        first = np.zeros(len(part), bool)
        rows = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        first[rows] = True
        first[0] = True
        begins = np.empty(len(part), bool)
        begins[0] = True
        begins[1:] = blank[:-1]
        begins = np.flatnonzero((begins | first) & ~blank)
        stops = np.empty(len(part), bool)
        stops[-1] = True
        stops[:-1] = blank[1:] | first[1:]
        stops = np.flatnonzero(stops & ~blank) + 1
        up, down = _powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * up, out=total[1:])
        ends = [stops, *(np.minimum(stops, begins + n) for n in prefixes)]
        found = [mix((total[end] - total[begins]) * down[begins]) for end in ends]
        hashes.append(np.stack(found, axis=1) if prefixes else found[0])
        starts.append(begins + lo)
    if not hashes:
        return np.zeros((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each row's begin (n + 1 values).

    A row with fewer words has one shingle of all its words; a row without
    words, or a null row, has none.  Repeats are kept.
    """
    words, first = word_hashes(*text_buffer(texts))
    counts = np.diff(first)
    have = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.zeros(len(have) + 1, np.int64)
    np.cumsum(have, out=bounds[1:])
    row = np.repeat(np.arange(len(have)), have)
    at = np.arange(bounds[-1]) - bounds[row] + first[row]
    left = np.minimum(counts[row], width)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for j in range(width):
        out = out * _STEP + np.where(left > j, padded[at + j], np.uint64(0))
    return mix(out + left.astype(np.uint64)), bounds


def distinct_per_row(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each row."""
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def min_hashes(hashes: np.ndarray, bounds: np.ndarray, permutations: int, seed: int) -> np.ndarray:
    """MinHash values (rows x permutations) under seeded universal hashes a * x + b.

    Rows without shingles get the largest value everywhere.
    """
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 1 << 63, permutations, dtype=np.uint64)
    out = np.full((len(bounds) - 1, permutations), np.iinfo(np.uint64).max, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for j in range(permutations):
            out[full, j] = np.minimum.reduceat(hashes * a[j] + b[j], bounds[full])
    return out
