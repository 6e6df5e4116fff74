"""Word hashes and shingle sets of Arrow text columns, computed with NumPy.

A word is a maximal run of characters other than space and the control
characters 0x09-0x0D.  These are single bytes in UTF-8 and never part of a
longer character, so the words of a whole Arrow batch are found on its byte
buffer, with no Python string per word.  A word's 64-bit hash depends on its
bytes only, hence is the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # text handled at once; a longer text is a slice of its own
HASH_BLOCK = 1 << 16


def mix64(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x.astype(np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about SLICE_BYTES of text: memory stays level."""
    if batch.num_rows == 0:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size.astype(np.int64)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def spread(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value beside every number of its range [low, high)."""
    times = np.maximum(high - low, 0)
    return np.repeat(values, times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the index of each text's first word (one more at the end)."""
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True  # a text's first byte starts a word whatever comes before
    inside = ~gap
    before = np.ones(len(data), bool)
    before[1:] = gap[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = gap[1:]
    starts = np.flatnonzero(inside & (before | first[:-1]))
    ends = np.flatnonzero(inside & (after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array, lower: bool = False, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the index of each text's first word.

    ``lower`` folds A-Z to a-z first; ``plain`` takes ASCII punctuation for
    space.  A null or empty text has no words.
    """
    data, bounds = utf8_bytes(texts)
    if lower or plain:
        table = np.arange(256, dtype=np.uint8)
        if lower:
            table[65:91] += 32
        if plain:
            table[[b for b in range(128) if not chr(b).isalnum()]] = 32
        data = table[data]
    starts, ends, first = word_spans(data, bounds)
    return hash_spans(data, starts, ends), first


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range [start, end); ranges are in order and do not overlap.

    Each byte counts as a fixed random number times a power of ``base`` given
    by its place; running sums make a range's total two look-ups.
    """
    base = 0x9E3779B97F4A7C15
    values = mix64(np.arange(1, 257, dtype=np.uint64))
    out = np.empty(len(starts), np.uint64)
    longest = int((ends - starts).max(initial=0)) + HASH_BLOCK
    with np.errstate(over="ignore"):
        power = np.multiply.accumulate(np.full(longest, base, np.uint64))
        inverse = np.multiply.accumulate(np.full(HASH_BLOCK, pow(base, -1, 1 << 64), np.uint64))
        i = 0
        while i < len(starts):
            lo = starts[i]
            j = int(np.searchsorted(starts, lo + HASH_BLOCK))
            total = np.zeros(ends[j - 1] - lo + 1, np.uint64)
            np.cumsum(values[data[lo:ends[j - 1]]] * power[:len(total) - 1], out=total[1:])
            s = starts[i:j] - lo
            out[i:j] = (total[ends[i:j] - lo] - total[s]) * inverse[s]
            i = j
    return mix64(out)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles, A-Z folded.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words, first = word_hashes(texts, lower=True)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        n = min(width, b - a)
        if n == 0:
            yield np.zeros(0, np.uint64)
            continue
        total = np.full(b - a - n + 1, n, np.uint64)
        with np.errstate(over="ignore"):
            for k in range(n):
                total = (total + words[a + k:b - n + k + 1]) * np.uint64(0xD6E8FEB86659FD93)
        total = np.sort(mix64(total))
        yield total[np.append(True, total[1:] != total[:-1])]
