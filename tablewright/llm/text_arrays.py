"""Texts of an Arrow column as flat numpy arrays: bytes, words, hashes and rolling hashes.

Word, shingle and window operators run inside ``mapInArrow``. They work on all texts of a
slice at once: one array of bytes, with the offsets at which each text begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; a longer text is a slice alone.
SLICE_BYTES = 1 << 19

# Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_BLOCK = 4096


def bytes_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 byte values that is true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# Words are runs of anything but ASCII white space.
SPACED_WORDS = ~bytes_table((0x20, 0x20), (0x09, 0x0D))
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
PLAIN_WORDS = bytes_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Lower case for A to Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the offsets of each text; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    small = np.array([pow(base, i, 1 << 64) for i in range(_BLOCK)], np.uint64)
    step = pow(base, _BLOCK, 1 << 64)
    large = [1]
    for _ in range(n // _BLOCK):
        large.append(large[-1] * step % (1 << 64))
    return (np.array(large, np.uint64)[:, None] * small[None, :]).ravel()[:n]


class Powers:
    """Powers of BASE and of its inverse, kept for slices of the usual size."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            up, down = _powers(BASE, n), _powers(BASE_INVERSE, n)
            if n > 2 * SLICE_BYTES:  # for one very long text: not kept
                return up, down
            self.up, self.down = up, down
        return self.up[:n], self.down[:n]


POWERS = Powers()


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of ``data`` (one longer than it) and the inverse powers.

    The hash of ``data[i:j]`` is ``(sums[j] - sums[i]) * inverse[i]``, whatever lies around it.
    """
    up, down = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:-1], out=sums[1:])
    return sums, down


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words begin and end (exclusive) in the bytes of all texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:]
    return np.flatnonzero(starts), np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:])) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, lower-cased (A-Z)."""
    sums, down = prefix_sums(LOWER[data])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, and the offsets of each text's words."""
    data, offsets = flat_bytes(texts)
    starts, ends = find_words(data, offsets, word_bytes)
    return hash_words(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, and the offsets of each text's.

    A text with fewer words, but not none, has one: its whole sequence.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.r_[0, np.cumsum(made)]
    first = np.repeat(offsets[:-1] - out_offsets[:-1], made) + np.arange(out_offsets[-1])
    length = np.repeat(np.minimum(counts, size), made)
    total = length.astype(np.uint64)
    padded = np.r_[words, np.zeros(size, np.uint64)]
    for i in range(size):
        term = padded[first + i] * np.uint64(pow(BASE, i + 1, 1 << 64))
        total += term if counts.min(initial=size) >= size else np.where(i < length, term, np.uint64(0))
    return mix(total), out_offsets
