"""Detect benchmark contamination in documents with a word-level Wu-Manber search.

The benchmark is broadcast as a search index, so the documents are not shuffled. A benchmark that
is too large to broadcast is hash-partitioned and searched one part at a time.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from subtrail.llm import arrays, columns, tasks
from subtrail.llm.arrays import Texts
from subtrail.llm.words import Words
from subtrail.llm.wu_manber import PatternTable
from subtrail.sources.scratch import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many of its words matches the benchmark.
WORDS_PER_HIT = 20

# The search index for a part takes about 25 times the size of its text.
PART_BYTES = 4 << 20

_MATCH_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Count the words of each document that are covered by a matching benchmark n-gram.

    ``benchmark`` has ``item_id`` and ``text``. An n-gram is ``window_words`` consecutive words of
    an item, or all words of a shorter item. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_hit``, the matching ``item_ids`` as sorted strings, and ``contaminated``,
    which is true if ``n_hit`` is nonzero and at least one in ``words_per_hit`` words matches.

    Null and empty texts have no words, and texts are never truncated. Duplicate rows and rows with
    a null id each get a result. An n-gram shared by several items matches all of them, duplicate
    items count once, and an item with a null id contributes to ``n_hit`` but not ``item_ids``.
    An empty benchmark matches nothing, and empty ``docs`` yields no rows. Other columns are ignored.
    """
    matches = _search_benchmark(
        docs, columns.doc_id(), benchmark, window_words, part_bytes
    )
    return matches.select(
        col("carried").alias("doc_id"),
        "n_words",
        "n_hit",
        "item_ids",
        _is_contaminated(words_per_hit).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    matches = _search_benchmark(docs, struct("*"), benchmark, window_words, part_bytes)
    return matches.filter(~_is_contaminated(words_per_hit)).select("carried.*")


class _BenchmarkIndex:
    """Search index over benchmark items: a vocabulary and one pattern table per n-gram length."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = Words.of(Texts.of(items["text"]))
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()
        widths = np.minimum(words.counts, window_words)
        self._tables = []
        for width in np.unique(widths[widths > 0]):
            item_indices = np.flatnonzero(widths == width)
            counts = words.counts[item_indices] - width + 1
            starts = arrays.ranges(words.offsets[item_indices], counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(symbols, width)[starts]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            pairs = np.unique(
                np.column_stack([pattern_ids, np.repeat(item_indices, counts)]), axis=0
            )
            self._tables.append(
                (
                    PatternTable(patterns),
                    arrays.find_run_offsets(pairs[:, 0]),
                    pairs[:, 1],
                )
            )

    def search(self, texts: Texts) -> pa.Array:
        """Return each text's word count, merged spans of matched words, and matching item ids."""
        words = Words.of(texts)
        codes = pc.index_in(words.spellings(), value_set=self._vocabulary)
        symbols = codes.fill_null(len(self._vocabulary)).to_numpy()
        spans = [np.zeros((3, 0), np.int64)]
        item_matches = [np.zeros((2, 0), np.int64)]
        for table, item_offsets, item_indices in self._tables:
            starts, pattern_ids = table.search(symbols)
            rows = arrays.find_slice_ids(words.offsets, starts)
            starts = starts - words.offsets[rows]
            in_bounds = starts + table.width <= words.counts[rows]
            spans.append(np.stack([rows, starts, starts + table.width])[:, in_bounds])
            rows, pattern_ids = np.unique(
                np.stack([rows, pattern_ids])[:, in_bounds], axis=1
            )
            counts = np.diff(item_offsets)[pattern_ids]
            matched_items = item_indices[
                arrays.ranges(item_offsets[pattern_ids], counts)
            ]
            item_matches.append(np.stack([np.repeat(rows, counts), matched_items]))
        span_rows, starts, ends = arrays.merge_spans(*np.concatenate(spans, axis=1))
        item_rows, item_indices = np.unique(
            np.concatenate(item_matches, axis=1), axis=1
        )
        num_texts = len(words.counts)
        return arrays.to_structs(
            n_words=words.counts,
            spans=arrays.to_lists(
                arrays.to_structs(start=starts, end=ends), span_rows, num_texts
            ),
            item_ids=arrays.to_lists(
                self._item_ids.take(item_indices), item_rows, num_texts
            ),
        )


def _search_benchmark(
    docs: DataFrame,
    passthrough: Column,
    benchmark: DataFrame,
    window_words: int,
    part_bytes: int,
) -> DataFrame:
    """Return ``carried`` (``passthrough``), ``n_words``, ``n_hit`` and ``item_ids`` per document."""
    items = benchmark.select(
        col("item_id").cast("string"), columns.text_bytes().alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_parts = math.ceil((total_bytes or 1) / part_bytes)
    empty_matches = array().cast(f"array<struct<{_MATCH_SCHEMA}>>")
    results = docs.select(passthrough, "text", empty_matches).toDF(
        "carried", "text", "found"
    )
    for part in range(num_parts):
        if part:
            results = materialize(results, "searched")
        part_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_parts)) == part
        )
        matches = _benchmark_matches(
            docs.sparkSession, _BenchmarkIndex(part_items.toArrow(), window_words)
        )
        results = results.withColumn("found", array_append("found", matches))
    item_ids = array_distinct(array_compact(flatten("found.item_ids")))
    return results.select(
        "carried",
        col("found")[0].n_words.alias("n_words"),
        _covered_length(sort_array(flatten("found.spans"))).alias("n_hit"),
        sort_array(item_ids).alias("item_ids"),
    )


def _benchmark_matches(spark: SparkSession, index: _BenchmarkIndex) -> Column:
    broadcast_index = tasks.share(spark, index)
    return tasks.map_texts(
        lambda texts: broadcast_index.value.search(texts), _MATCH_SCHEMA
    )


def _covered_length(sorted_spans: Column) -> Column:
    def make_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        return make_state(
            acc.total + max_end - greatest(acc.reach, span.start), max_end
        )

    return aggregate(sorted_spans, make_state(lit(0), lit(0)), add_span).total


def _is_contaminated(words_per_hit: int) -> Column:
    return (col("n_hit") > 0) & (words_per_hit * col("n_hit") >= col("n_words"))
