"""Column expressions for parsing log fields and deriving report keys."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    explode,
    lit,
    ltrim,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

TAB = "\t"

# Report key for lines that are missing the grouping field.
ERROR_KEY = "Error_Record"


def evaluate_once(expr: Column) -> Column:
    """Wrap a projected expression so that downstream filters do not recompute it.

    Catalyst inlines a projected expression into every filter on its result, but it cannot do that
    through a generator.
    """
    return explode(array(expr))


def split_fields(line: Column, limit: int = -1) -> Column:
    """Split a line on tabs, dropping trailing empty fields.

    With a ``limit``, the last element holds the unsplit remainder, which saves work on long lines.
    A line of only tabs yields one empty element, which ``field_count`` counts as zero fields.
    """
    trimmed = when(line.endswith(TAB), rtrim(line, lit(TAB))).otherwise(line)
    return split(trimmed, TAB, limit)


def field_count(fields: Column) -> Column:
    """Count the fields returned by ``split_fields`` when called without a limit."""
    return when(fields == array(lit("")), 0).otherwise(size(fields))


def subscriber_key(tel: Column, error_key: str = ERROR_KEY) -> Column:
    """Return the subscriber field unchanged, even if empty, or ``error_key`` if it is null."""
    return coalesce(tel, lit(error_key))


def day_key(time_text: Column, error_key: str = ERROR_KEY) -> Column:
    """Return the time field up to its first space, without validating it as a date.

    Return ``error_key`` if the field is null or consists of one or more spaces.
    """
    is_valid = (time_text == "") | (ltrim(time_text) != "")
    return coalesce(when(is_valid, substring_index(time_text, " ", 1)), lit(error_key))


def normal_key(key: Column) -> Column:
    """Normalize a key by trimming spaces and double quotes and uppercasing ASCII letters."""
    return translate(
        btrim(key, lit(' "')), string.ascii_lowercase, string.ascii_uppercase
    )


def text_shape(text: Column) -> Column:
    """Build a format mask by replacing ASCII digits with ``9`` and ASCII letters with ``a``."""
    mask_chars = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, mask_chars)


def repair_separators(line: Column) -> Column:
    """Fix incorrect separators introduced by log collectors.

    If a line has no tabs, replace its commas with tabs. In the time field, replace slashes with
    hyphens and the ISO 8601 ``T`` with a space.
    """
    tsv_line = when(line.contains(TAB), line).otherwise(translate(line, ",", TAB))
    fields = transform(
        split(tsv_line, TAB, 4),
        lambda field, index: when(index == 2, translate(field, "/T", "- ")).otherwise(
            field
        ),
    )
    return array_join(fields, TAB)
