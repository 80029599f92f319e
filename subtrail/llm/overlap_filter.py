"""Candidate pruning for large groups of documents, without pairwise comparisons.

Pages generated from the same template collide in LSH buckets even though they are not duplicates.
Only shingles that occur in multiple clusters can connect two clusters, and bags of sizes a and b
have similarity t only if their overlap is at least t / (1 + t) * (a + b). A document's shared
shingle count therefore gives an upper bound, ``reach``, on the size of any bag it could match. The
bound is from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, explode_outer, struct, when

from subtrail.llm import arrays, tasks
from subtrail.llm.arrays import Texts
from subtrail.llm.bag_minhash import Bags
from subtrail.operators.joins import SizedLookup, lookup_join
from subtrail.sources.scratch import materialize

GRID_KEYS = ("pivot", "quarter")


def compute_overlap_bounds(
    docs: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Return the bag ``size`` and ``reach`` of each document that shares a shingle across clusters.

    ``docs`` has ``doc_id``, ``class_id`` and ``text``. A document with multiple rows gets its
    minimum size and at least its maximum reach, so the filter produces no false negatives.
    """
    bag = tasks.map_texts(
        partial(_expand_bags, shingle_words=shingle_words), "array<long>"
    )
    shingles = docs.withColumn("bag", bag).select(
        "doc_id",
        "class_id",
        F.size("bag").alias("size"),
        explode_outer("bag").alias("shingle"),
    )
    is_shared = (F.min("class_id") < F.max("class_id")).alias("is_shared")
    shared = (
        shingles.groupBy("shingle").agg(is_shared).filter("is_shared").select("shingle")
    )
    shared = SizedLookup.store(shared, "shared-shingles")
    matched = lookup_join(
        shingles, shared, ["shingle"], "left_semi", spread=col("doc_id")
    )
    # Round so that floating-point error cannot exclude a pair exactly at the threshold.
    max_match_size = F.round(col("count") * (1 + 1 / similarity) - col("size"), 3)
    per_doc = matched.groupBy("doc_id", "size").count().groupBy("doc_id")
    return per_doc.agg(
        F.min("size").alias("size"), F.max(max_match_size).alias("reach")
    )


def prune_grid_entries(entries: DataFrame, bounds: DataFrame) -> DataFrame:
    """Drop entries that cannot match the opposite side of their grid, and resize the grids.

    An entry assigns a ``doc_id`` and its ``weight`` to the query side (``asks``) or the target side
    of a grid. In any similar pair, the smaller document has ``reach >= size``. Splitting both sides
    on this condition gives four quadrants, and the one where neither side meets it is dropped.
    """
    is_query = col("asks")
    own_half = (col("reach") >= col("size")).cast("int")
    quadrants = (
        when(is_query, 2 * own_half + half).otherwise(2 * half + own_half)
        for half in (0, 1)
    )
    partitioned = (
        entries.drop("grid_rows", "grid_columns")
        .join(bounds, "doc_id")
        .withColumn("quarter", explode(array(*quadrants)))
        .filter(col("quarter") > 0)
    )

    def agg_bounds(side: Column) -> Column:
        size, max_match_size = (when(side, col(name)) for name in ("size", "reach"))
        return struct(F.min(size).alias("size"), F.max(max_match_size).alias("reach"))

    def num_splits(side: Column) -> Column:
        return ceil(F.sum(when(side, col("weight"))))

    opposite_bounds = when(is_query, col("asked")).otherwise(col("asking"))
    pruned = _with_grid_totals(
        partitioned, asking=agg_bounds(is_query), asked=agg_bounds(~is_query)
    ).filter(
        (col("size") <= opposite_bounds.reach) & (opposite_bounds.size <= col("reach"))
    )
    resized = _with_grid_totals(
        pruned, grid_rows=num_splits(is_query), grid_columns=num_splits(~is_query)
    )
    return resized.select(entries.columns).dropna()


def _with_grid_totals(entries: DataFrame, **totals: Column) -> DataFrame:
    entries = materialize(entries, "seats")
    grids = entries.groupBy(*GRID_KEYS).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup_join(
        entries, SizedLookup.store(grids, "grids"), GRID_KEYS, spread=col("doc_id")
    )


def _expand_bags(texts: Texts, shingle_words: int) -> pa.Array:
    shingles, rows = Bags.of(texts, shingle_words).unrolled()
    return arrays.to_lists(shingles.view(np.int64), rows, len(texts.lengths))
