"""Hashes of words, word shingles and character n-grams, for many texts at a time.

These run inside tasks. A text's hashes never depend on which other texts share its chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_TEXTS = 1 << 10
MAX_BUCKET_BITS = 21

NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

_ODD_64 = np.uint64(0x9E3779B97F4A7C15)
_ODD_32 = np.uint32(0x9E3779B1)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One list per text: that of text i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.uint32), self.sizes())

    def lists(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def sums(self) -> np.ndarray:
        """The sum of each list in double precision, 0 for an empty one."""
        totals = np.zeros(len(self.bounds) - 1)
        filled = self.sizes() > 0
        totals[filled] = np.add.reduceat(
            self.values, self.bounds[:-1][filled], dtype=np.float64
        )
        return totals


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
    """``range(start, start + size)`` for each pair."""
    bounds = sizes_to_offsets(sizes)
    return RaggedArray(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds
    )


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch between texts, so that working arrays stay small. Nulls become empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + CHUNK_BYTES // CHUNK_TEXTS
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[1:] // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts[start:end].fill_null("")


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_word_boundaries(
    data: bytes, word_bytes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of bytes that the 256 flags of ``word_bytes`` mark."""
    inside = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", np.bool_)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_words(texts: Sequence[bytes], word_bytes: bytes = NON_SPACE) -> RaggedArray:
    """A 64-bit hash of every whole word, read eight bytes at a time."""
    data = b" ".join(texts) + b" " * 8
    starts, ends = find_word_boundaries(data, word_bytes)
    n_blocks = (ends - starts + 7) // 8
    blocks = ragged_ranges(np.zeros_like(starts), n_blocks)
    at = np.repeat(starts, n_blocks) + 8 * blocks.values
    left = np.repeat(ends, n_blocks) - at
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    parts = mix64(
        (eights[at] & _LOW_BYTES[np.minimum(left, 8)]) ^ left.view(np.uint64) * _ODD_64
    )
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return RaggedArray(
        np.add.reduceat(parts, blocks.bounds[:-1]), np.searchsorted(starts, text_starts)
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """A hash of every run of ``width`` words, in order. Fewer words make one shingle, or none."""
    sizes = words.sizes()
    starts = words.bounds[:-1] + width * np.arange(len(sizes))
    length = len(words.values) + width * len(sizes)
    padded = np.zeros(length + width, np.uint64)
    padded[ragged_ranges(starts, sizes).values] = words.values
    rolled = padded[:length]
    for step in range(1, width):
        rolled = rolled * _ODD_64 + padded[step : step + length]
    places = ragged_ranges(starts, np.maximum(sizes - width + 1, np.minimum(sizes, 1)))
    return RaggedArray(mix64(rolled[places.values]), places.bounds)


def distinct(lists: RaggedArray) -> RaggedArray:
    """Each list as a sorted set."""
    values = np.concatenate([lists.values[:0], *map(np.sort, lists.lists())])
    is_new = np.ones(len(values) + 1, np.bool_)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[lists.bounds] = True
    kept = np.flatnonzero(is_new[:-1])
    return RaggedArray(values[kept], np.searchsorted(kept, lists.bounds))


def compute_minhash_signatures(sets: RaggedArray, count: int) -> np.ndarray:
    """One row per set: its minimum under each of ``count`` permutations, or zeros if empty."""
    multipliers = mix64(np.arange(1, count + 1, dtype=np.uint64) * _ODD_64) | np.uint64(
        1
    )
    filled = sets.sizes() > 0
    starts = sets.bounds[:-1][filled]
    minima = np.zeros((count, len(filled)), np.uint64)
    step = max(1, CHUNK_BYTES // (sets.values.nbytes + 1))
    for first in range(0, count, step):
        permuted = multipliers[first : first + step, None] * sets.values
        minima[first : first + step, filled] = np.minimum.reduceat(
            permuted, starts, axis=1
        )
    return np.ascontiguousarray(minima.T)


def to_code_points(texts: Sequence[str], margin: int) -> RaggedArray:
    """The characters of each text as numbers, after ``margin`` spaces."""
    joined = "".join(" " * margin + text for text in texts)
    sizes = [len(text) + margin for text in texts]
    return RaggedArray(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), sizes_to_offsets(sizes)
    )


def ngram_buckets(
    characters: RaggedArray, orders: Sequence[int], bits: int
) -> Iterator[RaggedArray]:
    """For each order, the bucket of the n-gram that starts at each character.

    The texts need a margin of ``max(orders) - 1``, so that no n-gram sees two of them.
    """
    length = len(characters.values)
    padded = np.concatenate(
        (characters.values, np.full(max(orders), ord(" "), np.uint32))
    )
    rolled = np.ones(length, np.uint32)
    for order in range(1, max(orders) + 1):
        rolled ^= rolled >> 15
        rolled += padded[order - 1 : order - 1 + length]
        rolled *= _ODD_32
        if order in orders:
            yield RaggedArray(rolled >> (32 - bits), characters.bounds)


def count_buckets(
    features: Sequence[RaggedArray], bits: int
) -> tuple[RaggedArray, np.ndarray]:
    """The different buckets of each text of one chunk, and how often each occurs."""
    keys = np.concatenate([part.owners() << bits | part.values for part in features])
    keys, counts = np.unique(keys, return_counts=True)
    firsts = np.arange(len(features[0].bounds), dtype=np.uint32) << bits
    return RaggedArray(keys & ((1 << bits) - 1), np.searchsorted(keys, firsts)), counts
