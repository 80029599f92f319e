"""Secret detection and redaction using only built-in Spark functions.

Three regexes detect known secret formats. In addition, long runs of a character class are
candidates, and are flagged if the Shannon entropy of any sliding window reaches a threshold that
natural language does not. All computation is row-local, so a scan needs no shuffle.
"""

import math
import operator
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    col,
    concat,
    decode,
    encode,
    flatten,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from subtrail.llm import columns
from subtrail.llm.columns import let, prefix_scan


class CharacterClass(NamedTuple):
    """Entropy rule: flag a run of ``alphabet`` if any ``window`` reaches ``min_bits`` per char."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    # Random single-case keys, including base32, only reach about 4 bits on average.
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 24, 3.6),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 24, 3.6),
)

# Known high-entropy false positives. A pattern may match any part of a candidate.
ALLOW_LIST = (
    # Numbers, and alphabetic words or paths that are lowercase, capitalised or uppercase.
    r"^[0-9+/_-]++$",
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-])++$",
    r"^[A-Z/_-]++$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Placeholder values and sequential digits or letters.
    r"(?i:example|sample|placeholder|changeme|dummy|xxxxxx|0123456789|abcdefghij)",
)

# Known secret formats: credential assignments, cloud access keys and long hex strings.
_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_LONG_HEX_PATTERN = "[0-9a-f]{24,}"
_MIN_VALUE_LENGTH = 6

PATTERN_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[REDACTED]"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def scan_secrets(
    docs: DataFrame,
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each input row.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points (end exclusive). Spans
    of the same kind never overlap, but spans of different kinds may. They are sorted by start, with
    ties broken by ``PATTERN_KINDS`` order and then ``classes`` order. ``allow_list`` contains Java
    regexes and only suppresses entropy-based detections, never matches of a known format.

    Null or empty texts have no spans, and long texts are never truncated. Duplicate rows and rows
    with a null id each produce a result. Empty input returns no rows, and other columns are
    ignored.
    """
    spans = _find_secret_spans(columns.text_or_empty(), classes, allow_list)
    return docs.select(columns.doc_id(), spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    *,
    placeholder: str = PLACEHOLDER,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each contiguous region of ``text`` flagged by ``scan_secrets`` with ``placeholder``.

    All rows and other columns are preserved, and null texts stay null.
    """
    text = col("text").cast("string")

    def redact_spans(spans: Column) -> Column:
        segments = _split_around_spans(text, spans)
        return when(size(spans) > 0, array_join(segments, placeholder)).otherwise(text)

    spans = _find_secret_spans(columns.text_or_empty(), classes, allow_list)
    return docs.withColumn("text", let(spans, redact_spans))


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, over a candidate's sliding windows.

    For window size w and character counts c, the entropy is log2(w) - sum(c * log2(c)) / w. Each
    step updates the counts of the entering and leaving characters and their two terms in the sum.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 2)]
    term_deltas = lit([curr - prev for prev, curr in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc.counts
        decrement = when(
            step.leaving >= 0, term_deltas[counts[step.leaving] - 1]
        ).otherwise(0.0)
        delta = when(
            step.entering != step.leaving,
            term_deltas[counts[step.entering]] - decrement,
        )
        total = acc.total + delta.otherwise(0.0)
        return make_state(
            transform(
                counts,
                lambda count, code: (
                    count
                    + (code == step.entering).cast("int")
                    - (code == step.leaving).cast("int")
                ),
            ),
            total,
            when(step.leaving >= 0, least(acc.least, total)).otherwise(total),
        )

    def build_steps(codes: Column) -> Column:
        def make_step(code: Column, index: Column) -> Column:
            leaving = when(index >= window, codes[index - window]).otherwise(-1)
            return struct(code.alias("entering"), leaving.alias("leaving"))

        return transform(codes, make_step)

    codes = transform(split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1)
    initial_state = make_state(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(0.0))
    min_total = aggregate(let(codes, build_steps), initial_state, slide_window).least
    return F.round(math.log2(window) - min_total / window, 9)


def _find_secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return match.text.rlike(
            f"^{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{{_MIN_VALUE_LENGTH}}}"
        )

    matches_by_kind = [
        F.filter(
            _find_regex_matches(text, f"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+"),
            has_min_value_length,
        ),
        _find_regex_matches(text, _ACCESS_KEY_PATTERN),
        _find_regex_matches(text, _LONG_HEX_PATTERN),
        *(
            _find_high_entropy_spans(text, character_class, allow_list)
            for character_class in classes
        ),
    ]
    kinds = lit(
        [*PATTERN_KINDS, *(character_class.kind for character_class in classes)]
    )

    def to_spans(matches: Column, kind_index: Column) -> Column:
        spans = transform(
            matches, lambda match: struct(match.start, kind_index, match.end)
        )
        return spans.cast("array<struct<start: long, kind: int, end: long>>")

    def resolve_kind(span: Column) -> Column:
        return struct(
            kinds[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return transform(
        sort_array(flatten(transform(array(*matches_by_kind), to_spans))), resolve_kind
    )


def _find_high_entropy_spans(
    text: Column, character_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    _, alphabet, window, min_bits = character_class
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def is_secret(match: Column) -> Column:
        return ~match.text.rlike(allow_pattern) & (
            max_window_entropy(match.text, alphabet, window) >= min_bits
        )

    char_pattern = f"[{re.escape(alphabet)}]"
    return F.filter(
        _find_regex_matches(text, f"(?<!{char_pattern}){char_pattern}{{{window},}}"),
        is_secret,
    )


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the ``text``, ``start`` and ``end`` of each leftmost non-overlapping match.

    Spark does not return match offsets, so they come from a prefix sum of match and gap lengths.
    """

    def make_span(match: Column, end: Column) -> Column:
        return struct(
            match.alias("text"), (end - length(match)).alias("start"), end.alias("end")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        lengths = zip_with(
            gaps.otherwise(matches),
            matches,
            lambda gap, match: (length(gap) + length(match)).cast("long"),
        )
        return zip_with(matches, prefix_scan(lengths, operator.add), make_span)

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the regions covered by sorted spans."""
    gaps = zip_with(
        array_prepend(prefix_scan(spans.end, greatest), lit(0).cast("long")),
        array_append(spans.start, length(text).cast("long")),
        lambda start, end: struct(start.alias("start"), (end - start).alias("size")),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap.size > 0) | (i == 0) | (i == size(spans))
    )

    # UTF-32 allows constant-time indexing, whereas UTF-8 must be scanned from the start.
    def extract_segments(utf32: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            raw = substring(
                utf32, (4 * gap.start + 1).cast("int"), (4 * gap.size).cast("int")
            )
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), raw), "UTF-32")

        return transform(valid_gaps, extract_segment)

    return let(encode(text, "UTF-32"), extract_segments)
