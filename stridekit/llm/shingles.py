"""Word shingles of whole batches of texts, as hashes, without a loop over words.

A stretch of bytes or words is hashed as a polynomial modulo 2^64. One running sum over the batch
gives that of every stretch, since the multiplier is odd and so can be divided by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
#: Bytes of text that are hashed at once; the work takes some 50 times as much memory.
SLICE_BYTES = 2_000_000
BYTE_CODES = np.random.default_rng(11).integers(1, 2 ** 63, 256, np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A-Z and a-z get the same code.
BYTE_CODES[65:91] = BYTE_CODES[97:123]


BASE = 0x9E3779B97F4A7C15


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2 ** 64, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stretch_hashes(items: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the items from each ``begin`` to before its ``end``."""
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * powers(BASE, len(items)), dtype=np.uint64, out=sums[1:])
    back = powers(pow(BASE, -1, 2 ** 64), len(items) + 1)
    return mixed((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``SLICE_BYTES``; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE_BYTES
    limits = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(limits, limits[1:]) if b > a)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and the last ends; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_hashes(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words between white space, and where each begins and ends."""
    inside = ~SPACE[data]
    before = np.concatenate([[False], inside[:-1]])
    before[limits[:-1][limits[:-1] < len(data)]] = False
    begin = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[limits[1:][limits[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return stretch_hashes(BYTE_CODES[data], begin, end), begin, end


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, sorted, one text after the other, and the position
    where each text's begin and the last one's end. A text with fewer than ``WORDS`` words has
    one shingle of them all, and one without words has none."""
    data, limits = text_buffer(texts)
    word, begin, _ = word_hashes(data, limits)
    owner = np.searchsorted(limits, begin, side="right") - 1
    count = np.bincount(owner, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(count)])
    begin = np.flatnonzero((np.arange(len(word)) + WORDS <= first[owner + 1])
                           | (np.arange(len(word)) == first[owner]))
    owner = owner[begin]
    shingle = stretch_hashes(word, begin, np.minimum(begin + WORDS, first[owner + 1]))
    limits = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(limits, limits[1:]):
        shingle[a:b].sort()
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
