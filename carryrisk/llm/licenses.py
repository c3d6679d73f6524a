"""Detect license notices in text using MinHash LSH over overlapping windows.

Templates are grouped by length. Each group uses a stride at least as long as its longest
template and windows two strides wide. Every notice is therefore fully contained in some window,
with a known lower bound on their Jaccard similarity, which determines the number of bands.
Templates that share a band with a window become candidates. Exact shingle containment is then
computed for each contiguous span of up to one stride, to separate notices in the same window.

The scan is a single pass with no shuffle. Only the template index is broadcast.
"""

from __future__ import annotations

import heapq
import math
import operator
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from carryrisk.llm import hashing
from carryrisk.llm.hashing import RaggedArray
from carryrisk.llm.license_templates import TEMPLATES, LicenseTemplate
from carryrisk.llm.rows import limit_arrow_batches

SHINGLE_WORDS = 2
BAND_ROWS = 2
MAX_TEMPLATE_BYTES = 16 << 20
MATCHES_SCHEMA = "array<struct<license string, terms string, start long, end long, containment double>>"

# A notice may be longer than its template by this factor, due to insertions such as names.
_WINDOW_LENGTH_FACTOR = 1.25
_WINDOW_BATCH_SIZE = 256
_FILTER_BITS = 20
_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


class Match(NamedTuple):
    """A span of shingles and the fraction of a template it contains. Sorts by end position."""

    last: int
    first: int
    template: int
    containment: float
    merit: tuple[int, int, int, int]


class BandTable:
    """LSH band index for the templates that share a stride."""

    def __init__(
        self,
        stride: int,
        shingle_sets: dict[int, np.ndarray],
        containment: float,
        miss_rate: float,
    ):
        self.stride = stride
        sizes = [len(shingles) for shingles in shingle_sets.values()]
        self.min_shared = math.ceil(containment * min(sizes) - 1e-9)
        min_jaccard = (
            containment * min(sizes) / (2 * stride + (1 - containment) * min(sizes))
        )
        self.bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(min_jaccard**BAND_ROWS))
        )
        self.shingles = np.concatenate([*shingle_sets.values()])
        keys = self._band_keys(
            RaggedArray(self.shingles, hashing.sizes_to_offsets(sizes))
        )
        order = np.argsort(keys)
        self.keys, self.templates = (
            keys[order],
            np.array([*shingle_sets])[order // self.bands],
        )

    def _band_keys(self, shingle_sets: RaggedArray) -> np.ndarray:
        signatures = hashing.compute_minhash_signatures(
            shingle_sets, self.bands * BAND_ROWS
        )
        return hashing.mix64(signatures).reshape(-1, BAND_ROWS).sum(axis=1)

    def windows(
        self, shingles: RaggedArray, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of windows with enough template shingles to match.

        ``hits`` must include the position of every shingle that occurs in this table's templates.
        """
        hits = hits[np.isin(shingles.values[hits], self.shingles)]
        bounds = shingles.bounds
        text_starts = bounds[bounds.searchsorted(hits, "right") - 1]
        stride_starts = hits - (hits - text_starts) % self.stride
        starts = np.union1d(
            stride_starts, np.maximum(stride_starts - self.stride, text_starts)
        )
        ends = np.minimum(
            starts + 2 * self.stride, bounds[bounds.searchsorted(starts, "right")]
        )
        can_match = (
            np.searchsorted(hits, ends) - np.searchsorted(hits, starts)
            >= self.min_shared
        )
        return starts[can_match], ends[can_match]

    def retrieve(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, template_id)`` for each window and template that share a band."""
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            positions = hashing.ragged_ranges(
                starts[batch], ends[batch] - starts[batch]
            )
            keys = self._band_keys(
                RaggedArray(shingles[positions.values], positions.bounds)
            )
            left = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(left, mode="clip") == keys)
            right = np.searchsorted(self.keys, keys[hits], "right")
            entries = hashing.ragged_ranges(left[hits], right - left[hits])
            window_ids = batch_start + hits[entries.owners()] // self.bands
            for pair in np.unique(
                window_ids << 32 | self.templates[entries.values]
            ).tolist():
                window_id, template_id = divmod(pair, 1 << 32)
                yield starts[window_id], ends[window_id], template_id


def _normalise(texts: pa.Array) -> list[bytes]:
    """Lowercase and replace non-ASCII punctuation with spaces, preserving code point offsets."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN]", " ")
    return pc.utf8_lower(cleaned).cast(pa.large_binary()).to_pylist()


def _shingles(texts: Sequence[bytes]) -> RaggedArray:
    return hashing.hash_shingles(hashing.hash_words(texts, _WORD_BYTES), SHINGLE_WORDS)


def _word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, in code points."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    starts, ends = hashing.find_word_boundaries(text, _WORD_BYTES)
    return starts - continuations.searchsorted(
        starts
    ), ends - continuations.searchsorted(ends)


def _stride(length: int) -> int:
    return 2 ** math.ceil(math.log2(length * _WINDOW_LENGTH_FACTOR))


def _select_non_overlapping_matches(matches: Iterable[Match]) -> list[Match]:
    """Select the non-overlapping subset of sorted matches with the highest total ``merit``.

    Uses weighted interval scheduling, because a greedy choice would let a long template that
    spans two notices displace both.
    """
    end_positions = [-1]
    best_scores = [(0, 0, 0, 0)]
    backpointers = [None]
    for match in matches:
        prev_idx = bisect_left(end_positions, match.first) - 1
        score = tuple(map(operator.add, best_scores[prev_idx], match.merit))
        if score > best_scores[-1]:
            end_positions.append(match.last)
            best_scores.append(score)
            backpointers.append((match, prev_idx))
    selected, idx = [], len(backpointers) - 1
    while idx:
        match, idx = backpointers[idx]
        selected.append(match)
    return selected


class LicenseIndex:
    """Search index of license templates that ignores case, punctuation and line breaks.

    A notice matches if one span contains at least the fraction ``containment`` of a template's
    two-word shingles. The LSH lookup misses such a notice with probability below ``miss_rate``.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        containment: float = 0.8,
        miss_rate: float = 1e-6,
    ):
        if (
            sum(len(template.text.encode()) for template in templates)
            > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                f"the templates may hold {MAX_TEMPLATE_BYTES} bytes at most"
            )
        self.templates = tuple(templates)
        self.containment = containment
        texts = pa.array([template.text for template in templates], pa.string())
        shingles = _shingles(_normalise(texts))
        shingle_sets = hashing.distinct(shingles)
        self.wordings = shingles.lists()
        self.sets = shingle_sets.lists()
        self.maybe_known = np.zeros(1 << _FILTER_BITS, np.bool_)
        self.maybe_known[shingle_sets.values >> (64 - _FILTER_BITS)] = True
        sets_by_stride = defaultdict(dict)
        for template_id, length in enumerate(shingles.sizes()):
            if length:
                sets_by_stride[_stride(length)][template_id] = self.sets[template_id]
        self.tables = [
            BandTable(stride, template_sets, containment, miss_rate)
            for stride, template_sets in sets_by_stride.items()
        ]

    def _candidates(self, shingles: RaggedArray) -> dict[int, dict[int, set[int]]]:
        """Return matching shingle positions in qualifying windows, keyed by text and template."""
        candidates = defaultdict(lambda: defaultdict(set))
        # Prefilter to skip signatures for windows with too few shingles to match any template.
        hits = np.flatnonzero(self.maybe_known[shingles.values >> (64 - _FILTER_BITS)])
        for table in self.tables:
            windows = table.windows(shingles, hits)
            for start, end, template_id in table.retrieve(shingles.values, *windows):
                template_set = self.sets[template_id]
                window = shingles.values[start:end]
                is_shared = (
                    template_set.take(template_set.searchsorted(window), mode="clip")
                    == window
                )
                if (
                    len(set(window[is_shared].tolist())) / len(template_set)
                    >= self.containment
                ):
                    text_idx = shingles.bounds.searchsorted(start, "right") - 1
                    candidates[text_idx][template_id].update(
                        (start + np.flatnonzero(is_shared)).tolist()
                    )
        return candidates

    def _stretches(
        self, shingles: np.ndarray, template_id: int, positions: list[int]
    ) -> Iterator[Match]:
        """Yield spans that meet the containment threshold, ordered by end position.

        Both endpoints of a span must contribute to the match. Its ``merit`` score is the number
        of shared shingles minus missing shingles and excess length. Ties are broken by template
        coverage (including repeated shingles), then shortest span, then template order.
        """
        set_size = len(self.sets[template_id])
        template_counts = Counter(self.wordings[template_id].tolist())
        stride = _stride(template_counts.total())
        allowed_length = math.ceil(template_counts.total() * _WINDOW_LENGTH_FACTOR)
        hashes = shingles[positions].tolist()
        for end_idx, end_pos in enumerate(positions):
            start_indices = range(bisect_left(positions, end_pos - stride), end_idx + 1)
            span_counts = {}
            n_covered = 0
            if len(start_indices) / set_size < self.containment:
                continue
            for start_idx in reversed(start_indices):
                shingle = hashes[start_idx]
                span_counts[shingle] = span_counts.get(shingle, 0) + 1
                if span_counts[shingle] <= template_counts[shingle]:
                    n_covered = n_covered + 1
                    n_shared = len(span_counts)
                    length = end_pos - positions[start_idx] + 1
                    if n_shared / set_size >= self.containment:
                        overlap_score = max(
                            2 * n_shared - set_size - max(length - allowed_length, 0), 1
                        )
                        score = overlap_score, n_covered, -length, -template_id
                        yield Match(
                            end_pos,
                            positions[start_idx],
                            template_id,
                            n_shared / set_size,
                            score,
                        )
                elif shingle == hashes[end_idx]:
                    break

    def _notices(
        self, shingles: np.ndarray, candidates: dict[int, set[int]]
    ) -> Iterator[Match]:
        """Yield the matches in one text, rescanning unmatched positions to find nested notices."""
        consumed = set()
        while True:
            remaining = {
                template_id: sorted(positions - consumed)
                for template_id, positions in candidates.items()
            }
            spans = [self._stretches(shingles, *item) for item in remaining.items()]
            if not (selected := _select_non_overlapping_matches(heapq.merge(*spans))):
                return
            for match in selected:
                positions = remaining[match.template]
                span_positions = positions[
                    bisect_left(positions, match.first) : bisect_right(
                        positions, match.last
                    )
                ]
                hashes = shingles[span_positions].tolist()
                excess = Counter(hashes) - Counter(
                    self.wordings[match.template].tolist()
                )
                consumed.update(
                    pos
                    for pos, shingle in zip(span_positions, hashes)
                    if shingle not in excess
                )
                yield match

    def search(self, chunk: pa.Array) -> list[list[tuple]]:
        """Return each text's matches sorted by start offset, using the best template per passage."""
        texts = _normalise(chunk)
        shingles = _shingles(texts)
        results = [[] for _ in texts]
        for text_idx, candidates in self._candidates(shingles).items():
            starts, ends = _word_offsets(texts[text_idx])
            for match in self._notices(shingles.values, candidates):
                first, last = np.subtract(
                    (match.first, match.last), shingles.bounds[text_idx]
                )
                span = int(starts[first]), int(
                    ends.take(last + SHINGLE_WORDS - 1, mode="clip")
                )
                results[text_idx].append(
                    (*self.templates[match.template][:2], *span, match.containment)
                )
        return [sorted(matches, key=lambda match: match[2]) for matches in results]


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Add a ``licenses`` array column with the license notices found in ``text``.

    Each element has ``license``, ``terms``, ``start``, ``end`` and ``containment``. Offsets are in
    code points from the start of ``text``, and ``end`` is exclusive. If several templates match
    a passage equally well, the first one listed is used.

    Null or empty text has no matches. Duplicate rows are scanned independently. An existing
    ``licenses`` column is replaced and other columns are preserved. Empty input returns an empty
    DataFrame.
    """
    index, arrow_type = index or LicenseIndex(), to_arrow_type(
        DataType.fromDDL(MATCHES_SCHEMA)
    )

    @arrow_udf(MATCHES_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        results = [
            matches
            for chunk in hashing.iter_chunks(texts)
            for matches in index.search(chunk)
        ]
        return pa.array(results, arrow_type)

    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn("licenses", search("text"))
