"""Find and redact secrets in full texts, using built-in Spark functions and no shuffle.

Three regexes match credential assignments, access key ids and long hexadecimal strings. The
Markov models flag any other long token that is far more likely to be random than not.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from carryrisk.functions.numbers import integer_divide
from carryrisk.llm.columns import bind, null_to_empty, prefix_scan
from carryrisk.llm.secret_model import TOKEN_CHARACTERS, SecretModel

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Patterns for a value assigned to a credential-like name, a cloud access key id, and a hex key.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"
MIN_ASSIGNED_CHARACTERS = 6

LONG_TOKEN_PATTERN = f"[{TOKEN_CHARACTERS}]{{16,}}"
MIN_LOG_RATIO = 10.0
PLACEHOLDER = "[REDACTED]"
# Seeking to an offset scans from the start of the string, so texts are split into pages first.
_PAGE_SIZE = 256


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, length_fn: Callable[[Column], Column]
) -> Column:
    """Return spans over the last ``length_fn(match)`` characters of each match, skipping nulls."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        end_offsets = when(
            size(matches) > 0, prefix_scan(segment_lengths, operator.add)
        ).otherwise(array())
        return zip_with(matches, end_offsets, build_span)

    def build_span(match: Column, end: Column) -> Column:
        start = end - length_fn(match)
        rank = lit(KINDS.index(kind))
        return struct(start.alias("start"), rank.alias("rank"), end.alias("end"))

    spans = bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return F.filter(spans, lambda span: span["start"].isNotNull())


def find_secret_spans(
    text: Column | str,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    values_only: bool = False,
) -> Column:
    """Return the ``(kind, start, end)`` of every secret, sorted by start and then ``KINDS`` order.

    Offsets are zero-based code point positions, end exclusive. Spans of the same kind never
    overlap; spans of different kinds may. An assignment's span starts at its name, or at its value
    if ``values_only``. Tokens without a letter are treated as numbers and not flagged as random.
    Null or empty text has no spans.
    """

    def get_assignment_length(match: Column) -> Column:
        value_length = length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        return when(
            value_length >= MIN_ASSIGNED_CHARACTERS,
            value_length if values_only else length(match),
        )

    def get_random_token_length(token: Column) -> Column:
        is_random = model.log_likelihood_ratio(token) >= min_log_ratio
        return when(is_random & token.rlike("[A-Za-z]"), length(token))

    def resolve_kind(span: Column) -> Column:
        kind = lit(list(KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    text = null_to_empty(text)
    spans = concat(
        _find_pattern_spans(text, "assign", ASSIGNMENT_PATTERN, get_assignment_length),
        _find_pattern_spans(text, "access", ACCESS_KEY_PATTERN, length),
        _find_pattern_spans(text, "hex", HEX_PATTERN, length),
        _find_pattern_spans(
            text, "random", LONG_TOKEN_PATTERN, get_random_token_length
        ),
    )
    return transform(sort_array(spans), resolve_kind)


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each run of overlapping spans with one placeholder. Spans must be sorted by start."""

    def replace_spans(
        sorted_spans: Column, pages: Column, running_max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page = integer_divide(start, lit(_PAGE_SIZE))
            last_page = integer_divide(end, lit(_PAGE_SIZE))
            page_text = array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return substr(page_text, start % _PAGE_SIZE + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = zeroifnull(get(running_max_ends, i - 1))
            segment = concat(slice_text(previous_end, span["start"]), lit(placeholder))
            return when(span["start"] >= previous_end, segment)

        tail = slice_text(array_max(running_max_ends), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def apply_redaction(sorted_spans: Column) -> Column:
        pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)
        inputs = struct(
            pages.alias("pages"),
            prefix_scan(sorted_spans["end"], greatest).alias("covered"),
        )
        redacted = bind(
            inputs,
            lambda bound: replace_spans(sorted_spans, bound["pages"], bound["covered"]),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return bind(spans, apply_redaction)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``secrets`` by applying :func:`find_secret_spans` to ``text``.

    Run time is near linear in text length. Duplicate rows are each scanned. An existing ``secrets``
    is replaced; other columns pass through, including nulls. Empty input gives empty output.
    """
    return docs.withColumn("secrets", explode(array(find_secret_spans("text", model))))


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Redact every secret in ``text``, keeping the name it is assigned to.

    All rows and columns are preserved, and null text stays null.
    """
    spans = find_secret_spans("text", model, values_only=True)
    return docs.withColumn("text", redact(col("text"), spans))
