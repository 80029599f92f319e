"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum) for an associative ``combine``.

    Appending to an array copies it, so a plain fold would take quadratic time. This uses a
    Hillis-Steele scan, which doubles the stride in each of log n steps.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            totals,
            lambda total, i: when(
                i >= stride, combine(totals[i - stride], total)
            ).otherwise(total),
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)
