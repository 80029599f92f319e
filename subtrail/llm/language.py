"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an *escape* from every longer one (method C of Moffat, 1990, with exclusions). The
statistics are frozen during scoring, so a byte's code length depends only on its context. The
predicted language is the one with the shortest total code length.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright, struct, when

from subtrail.llm import arrays, columns, tasks
from subtrail.llm.arrays import Texts
from subtrail.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Texts are left-padded with newlines to give their first bytes a full context.
_PADDING_BYTE = ord("\n")

# A task flushes its partial counts once the buffer exceeds this many rows.
_MAX_BUFFERED_COUNTS = 1 << 21

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class _TreeLevel(NamedTuple):
    """The nodes at one depth of a context tree. An n-gram is a context plus the next byte.

    For each context, stores its total count, the number of distinct bytes that follow it, and the
    count of those bytes in the parent context, where they are excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    counts_in_parent: np.ndarray


class ContextTree:
    """PPM statistics for one language, from n-gram counts of the deepest levels up to ``order``.

    The first of ``levels`` must be unpruned, because all shorter contexts are aggregated from it.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], order: int):
        self._depths: list[_TreeLevel] = []
        for depth, (grams, counts) in enumerate(
            levels[:1] * (order + 1 - len(levels)) + levels
        ):
            suffixes, inverse = np.unique(
                _last_bytes(grams, depth + 1), return_inverse=True
            )
            freqs = np.bincount(inverse, counts, len(suffixes)).astype(np.int64)
            parent_freqs = freqs
            if depth:
                parent = self._depths[-1]
                parent_freqs = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(suffixes, depth))
                ]
            offsets = arrays.find_run_offsets(suffixes >> 8)
            totals = arrays.sum_slices(freqs, offsets)
            parent_freqs = arrays.sum_slices(parent_freqs, offsets)
            contexts = suffixes[offsets[:-1]] >> 8
            self._depths.append(
                _TreeLevel(
                    suffixes, freqs, contexts, totals, np.diff(offsets), parent_freqs
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the bits to encode each n-gram's last byte. 2^-bits sums to 1 over all 256 bytes."""
        inverse_probs = np.ones(len(grams))
        is_pending = np.ones(len(grams), bool)
        excluded_count, excluded_symbols = np.zeros((2, len(grams)), np.int64)
        for depth, level in reversed(list(enumerate(self._depths))):
            pending = np.flatnonzero(is_pending)
            suffixes = _last_bytes(grams[pending], depth + 1)
            context_hits, nodes = arrays.lookup_sorted(level.contexts, suffixes >> 8)
            gram_hits, gram_indices = arrays.lookup_sorted(
                level.grams, suffixes[context_hits]
            )
            pending = pending[context_hits]
            freqs = level.symbols[nodes]
            totals = level.totals[nodes] - excluded_count[pending] + freqs
            freqs[gram_hits] = level.counts[gram_indices]
            inverse_probs[pending] *= totals / freqs
            is_pending[pending[gram_hits]] = False
            excluded_count[pending] = level.counts_in_parent[nodes]
            excluded_symbols[pending] = level.symbols[nodes]
        inverse_probs[is_pending] *= 256 - excluded_symbols[is_pending]
        return np.log2(inverse_probs)


class LanguageModel(NamedTuple):
    """The context trees of all trained languages, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the code length, in bits, of each text in each language."""
        bits = np.zeros((len(texts.lengths), len(self.trees)))
        for start, grams in _iter_ngrams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            # Look up in sorted order for CPU cache locality.
            sort_order = np.argsort(distinct)
            gram_bits = np.empty(len(distinct))
            offsets = np.clip(texts.offsets - start, 0, len(grams))
            rows = np.flatnonzero(np.diff(offsets))
            for lang_index, tree in enumerate(self.trees.values()):
                gram_bits[sort_order] = tree.code_lengths(distinct[sort_order])
                bits[rows, lang_index] += np.add.reduceat(
                    gram_bits.take(codes), offsets[rows]
                )
        return bits


@scratch_scope()
def train_language_model(
    docs: DataFrame, *, order: int = 3, max_grams: int = 4_000_000
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` bytes on each ``text`` with a ``lang``.

    Texts are counted in full, including duplicate rows. Because the model is broadcast, a level
    with more than ``max_grams`` n-grams has its rarest contexts pruned, with a warning; otherwise
    all n-grams are kept. Pruned contexts back off to shorter ones, and retained contexts keep their
    counts from the full dataset. Null texts, empty texts and other columns are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    labelled = docs.select(
        col("lang").cast("string"), columns.text_bytes().alias("text")
    )
    partial_counts = labelled.dropna().mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, seen long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
    levels = [materialize(counts, "grams")]
    while (depth := order + 1 - len(levels)) and levels[0].count() > max_grams:
        by_suffix = levels[0].groupBy(
            "lang", (col("gram") % (1 << 8 * depth)).alias("gram")
        )
        levels.insert(
            0, materialize(by_suffix.agg(F.sum("seen").alias("seen")), "grams")
        )
    if not depth and levels[0].select("lang").distinct().count() > max_grams:
        raise ValueError("there are more languages than max_grams")
    retained_levels = [levels[0].toArrow(), *_prune_contexts(levels[1:], max_grams)]
    trees = {}
    for language in sorted(retained_levels[0]["lang"].unique().to_pylist()):
        tables = (
            level.filter(pc.field("lang") == language) for level in retained_levels
        )
        lang_levels = [
            (table["gram"].to_numpy(), table["seen"].to_numpy()) for table in tables
        ]
        trees[language] = ContextTree(lang_levels, order)
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each input row.

    The prediction uses the full text and nothing else. ``score`` is the posterior probability of
    the predicted language under a uniform prior. Ties go to the language name that sorts first.

    A text that is null, empty or has no letters is labelled ``und`` with score 0 and null bits per
    byte, as is every text if the model has no languages. Duplicate rows and rows with a null id are
    scored like any other. Empty input returns no rows, and other columns are ignored.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.select(columns.doc_id(), prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows with a confident ``identify_languages`` prediction, preserving all columns.

    A row is dropped if it is ``und``, scores below ``min_score``, or exceeds ``max_bits_per_byte``
    even in its best language. The default limit is the uncompressed size of the text.
    """

    def is_confident(pred: Column) -> Column:
        return (pred.score >= min_score) & (pred.bits_per_byte <= max_bits_per_byte)

    return docs.filter(
        columns.let(_prediction_column(docs.sparkSession, model), is_confident)
    )


def _prune_contexts(levels: list[DataFrame], max_grams: int) -> Iterator[pa.Table]:
    """Yield, per level, all n-grams of the most frequent contexts that fit within ``max_grams``.

    Contexts are ranked by relative frequency within their language. The cutoff never decreases
    with depth, so the parent of a retained context is also retained.
    """
    cutoff = 0.0
    for counts in levels:
        totals = counts.groupBy("lang").agg(F.sum("seen").alias("total"))
        context_total = F.sum("seen").over(
            Window.partitionBy("lang", shiftright("gram", 8))
        )
        with_totals = counts.join(broadcast(totals), "lang")
        grams = with_totals.withColumn("share", context_total / col("total"))
        histogram = (
            grams.groupBy("share").count().toArrow().sort_by([("share", "descending")])
        )
        cumulative = np.cumsum(histogram["count"].to_numpy())
        cutoff_index = np.searchsorted(cumulative, max_grams, "right")
        cutoff = max(cutoff, histogram["share"][cutoff_index].as_py())
        retained = grams.filter(col("share") > cutoff).select(counts.columns).toArrow()
        log.warning(
            "max_grams leaves %d of the %d grams of a depth",
            len(retained),
            cumulative[-1],
        )
        yield retained


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    if not model.trees:
        return undetermined
    model_bc = tasks.share(spark, model)
    predicted = tasks.map_texts(
        lambda texts: _predict(texts, model_bc.value), _PREDICTION_SCHEMA
    )
    return when(columns.text_or_empty().rlike(r"\p{L}"), predicted).otherwise(
        undetermined
    )


def _predict(texts: Texts, model: LanguageModel) -> pa.Array:
    bits = model.code_lengths(texts)
    min_bits = bits.min(axis=1)
    return arrays.to_structs(
        lang_pred=pa.array(list(model.trees)).take(bits.argmin(axis=1)),
        score=1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        bits_per_byte=min_bits / np.maximum(texts.lengths, 1),
    )


def _iter_ngrams(texts: Texts, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, n-grams) chunks. Each integer packs a byte and ``order`` preceding bytes."""
    padded = np.pad(texts.data, (7, 0))
    prefix_lengths = np.minimum(texts.lengths, order)
    prefix_positions = arrays.ranges(texts.offsets[:-1], prefix_lengths)
    valid_lengths = arrays.ranges(1, prefix_lengths)
    padding = int.from_bytes(bytes([_PADDING_BYTE] * (order + 1)))
    for start in range(0, len(texts.data), 2 * arrays.CHUNK_BYTES):
        windows = arrays.sliding_uint64_view(padded)[
            start : start + 2 * arrays.CHUNK_BYTES
        ].byteswap()
        grams = _last_bytes(windows.view(np.int64), order + 1)
        in_chunk = slice(
            *np.searchsorted(prefix_positions, [start, start + len(grams)])
        )
        indices = prefix_positions[in_chunk] - start
        count = valid_lengths[in_chunk]
        grams[indices] = (
            _last_bytes(grams[indices], count) | padding >> 8 * count << 8 * count
        )
        yield start, grams


def _last_bytes(grams: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    return grams & (1 << 8 * count) - 1


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        sums = grouped.aggregate([("seen", "sum")])
        return sums.rename_columns({"seen_sum": "seen"}).to_batches()

    buffer: list[pa.Table] = []
    for batch in batches:
        for language in batch["lang"].unique():
            texts = Texts.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            for _, grams in _iter_ngrams(texts, order):
                unique_grams, counts = np.unique(grams, return_counts=True)
                lang = pa.repeat(language, len(unique_grams))
                buffer.append(
                    pa.table({"lang": lang, "gram": unique_grams, "seen": counts})
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from merge_counts(buffer)
                    buffer = []
    if buffer:
        yield from merge_counts(buffer)
