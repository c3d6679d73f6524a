"""Count-based quality signals over a full text, computed with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from carryrisk.functions.literals import typed_literal
from carryrisk.llm.columns import WORD_PATTERN, bind, null_to_empty, words

REPEAT_WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that it for on was with as be by this have
    der die und den von zu das mit sich des auf ist im nicht ein eine
    de la le et les en un du une que est pour dans qui sur
    el y los del se las por con no una su para
""".split()

_COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_punctuation_runs": r"[!?#*$%&|<>=~^]{2,}",
}
_SENTENCE_END_PATTERN = r"""(?<![.!?])[.!?。]["')”»]?\s*+$"""


def _find_duplicate_positions(windows: Column) -> Column:
    """Return the sorted indices of array values that occur more than once."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous_value = get(sorted_entries, i - 1)["value"]
            next_value = get(sorted_entries, i + 1)["value"]
            return (entry["value"] == previous_value) | (entry["value"] == next_value)

        return sort_array(F.filter(sorted_entries, is_duplicate)["at"])

    entries = transform(
        windows, lambda value, i: struct(value.alias("value"), i.alias("at"))
    )
    return bind(sort_array(entries), find_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at ``starts``, which must be sorted ascending."""
    incremental_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(incremental_counts, lit(0), lambda acc, count: acc + count)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate windows, comparing windows by their 64-bit hash."""

    def count_from_hashes(window_hashes: Column) -> Column:
        has_duplicates = size(array_distinct(window_hashes)) < size(window_hashes)
        return when(
            has_duplicates,
            bind(_find_duplicate_positions(window_hashes), _count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(1), size(tokens) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(tokens, start, REPEAT_WINDOW))
    )
    return when(
        size(tokens) > REPEAT_WINDOW, bind(hashes, count_from_hashes)
    ).otherwise(0)


def text_signals(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 for null or empty text.

    ``word_chars`` counts code points in words. Lines are split on line feeds and counted only if
    they contain a word; ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words``
    counts words in any 8-word window that occurs more than once. ``n_stop_words`` counts distinct
    stop words.
    """
    text = null_to_empty(text)

    def compute_signals(tokens: Column, vocabulary: Column, lines: Column) -> Column:
        stop_words = array_intersect(
            vocabulary, typed_literal(STOP_WORDS, "array<string>")
        )
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_distinct_words": size(vocabulary),
            "n_stop_words": size(stop_words),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_closed_lines": size(
                F.filter(lines, lambda line: line.rlike(_SENTENCE_END_PATTERN))
            ),
        }
        for name, pattern in _COUNTED_PATTERNS.items():
            counts[name] = regexp_count(text, lit(pattern))
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split_and_compute_signals(tokens: Column) -> Column:
        inputs = array(
            array_distinct(tokens),
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        return bind(
            inputs,
            lambda bound: compute_signals(tokens, vocabulary=bound[0], lines=bound[1]),
        )

    return bind(words(text), split_and_compute_signals)
