"""Near-duplicate document clustering using BagMinHash LSH banding and exact verification.

Two documents are connected by an edge if they share a signature band and the weighted Jaccard
similarity of their shingle bags meets the threshold. A cluster is a connected component.

1. Exact duplicates are collapsed into the document with the smallest id.
2. Every member of an LSH bucket is verified against the bucket's *pivot*: the member whose buckets
   have the largest total size, which among near-duplicates is the one closest to the original.
   This resolves nearly all buckets in time linear in their size.
3. If a pivot's members still span several clusters, those outside the largest cluster are compared
   with all others. Large groups are partitioned into a grid of bounded cells, each returning at
   most one edge per cluster. This preserves connectivity without materializing the pairs.
4. Large grids are first pruned of members that overlap too little with other clusters to match any
   of them. This filter is also exact, and keeps the cost linear for pages that share a template.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from subtrail.llm import arrays, columns, tasks
from subtrail.llm.arrays import Texts
from subtrail.llm.bag_minhash import Bags, signatures
from subtrail.llm.overlap_filter import (
    GRID_KEYS,
    compute_overlap_bounds,
    prune_grid_entries,
)
from subtrail.operators.components import connected_components
from subtrail.operators.joins import SizedLookup, salted_join, prefilter_by_keys
from subtrail.settings import overridden
from subtrail.sources.scratch import materialize, scratch_path, scratch_scope

# Approximate limit on the text size on each side of a grid cell.
_SIDE_BYTES = 1 << 20

# Up to this many grid rows, replicating the texts shuffles less data than counting their shingles.
_FEW_GRID_ROWS = 4

_SHINGLES_AT_ONCE = 4096

# Each step materializes its output, after which its shuffle files only waste disk space.
_FREE_SHUFFLES_AT_ONCE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SimilarityRule(NamedTuple):
    """Similarity and LSH parameters. The defaults miss 6 in 100,000 pairs at the threshold."""

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), *, side_docs: int = 256
) -> DataFrame:
    """Return one row per ``doc_id``, with the smallest id in its cluster as ``class_id``.

    ``side_docs`` is the number of documents per side of a grid cell; it never affects the result.

    A text shorter than one shingle counts as a single shingle. Texts without words are duplicates
    only if they are identical, and null is treated as empty. Texts are never truncated, and the
    similarity threshold is inclusive. Rows with the same id form one document, which can match on
    any of its texts. Rows with a null id are excluded. Empty input returns no rows, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "classes")
    with scratch_scope(), overridden(spark, _FREE_SHUFFLES_AT_ONCE):
        _find_clusters(docs, rule, side_docs).write.parquet(path)
    ids = docs.select(columns.doc_id()).dropna().distinct()
    return _with_cluster_id(
        ids, spark.read.schema("node long, root long").parquet(path)
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from ``cluster_near_duplicates``.

    All columns are preserved. Among rows with the same id, the one whose text sorts first is kept.
    Rows with a null id are all kept.
    """
    clusters = cluster_near_duplicates(docs, rule)
    canonical_ids = clusters.filter(F.col("doc_id") == F.col("class_id")).select(
        "doc_id"
    )
    rows = docs.select(columns.doc_id(), struct("*").alias("row")).join(
        canonical_ids, "doc_id"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        rows.withColumn("place", row_number).filter(F.col("place") == 1).select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def _find_clusters(docs: DataFrame, rule: SimilarityRule, side_docs: int) -> DataFrame:
    """Map each non-root document to its root, the smallest id in its cluster."""
    texts = docs.select(
        columns.doc_id(), columns.text_or_empty().alias("text")
    ).dropna()
    band_keys = tasks.map_texts(partial(_compute_band_keys, rule=rule), "array<long>")
    digest = unhex(sha2("text", 256))
    hashed = texts.select("doc_id", digest, octet_length("text"), band_keys)
    hashed = materialize(
        hashed.toDF("doc_id", "digest", "bytes", "buckets"), "signatures"
    )

    originals = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("original"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("bytes", "buckets")),
    )
    digests = hashed.select("digest", "doc_id")
    duplicates = salted_join(
        digests, originals, ["digest"], spread=F.col("doc_id"), size="copies"
    )
    members = _assign_pivots(originals.withColumnRenamed("original", "doc_id"))
    candidate_ids = members.select("doc_id").union(members.select("pivot")).distinct()
    candidate_ids = SizedLookup.store(candidate_ids, "candidate-ids")
    texts = prefilter_by_keys(texts, candidate_ids, ["doc_id"]).join(
        candidate_ids.table, "doc_id"
    )
    texts = materialize(texts, "candidates")

    clusters = connected_components(_find_pivot_edges(members, texts, rule))
    cross_edges = _find_cross_cluster_edges(members, clusters, texts, rule, side_docs)
    return connected_components(
        clusters.union(cross_edges).union(duplicates["doc_id", "original"])
    )


def _compute_band_keys(texts: Texts, rule: SimilarityRule) -> pa.Array:
    """Hash each band of each text's signature. Texts without words get no keys."""
    bags = Bags.of(texts, rule.shingle_words)
    rows = np.flatnonzero(bags.sizes)
    # Round to float32, because the last digits of a logarithm can differ between CPUs.
    minhashes = signatures(bags, rule.bands * rule.band_size)[rows].astype(np.float32)
    components = minhashes.view(np.uint32)
    positional_hashes = arrays.mix64(
        components + arrays.mix64(np.arange(components.shape[1]))
    )
    keys = positional_hashes.reshape(-1, rule.band_size).sum(axis=1).view(np.int64)
    return arrays.to_lists(keys, np.repeat(rows, rule.bands), len(bags.sizes))


def _assign_pivots(hashed: DataFrame) -> DataFrame:
    """Return distinct (``pivot``, ``doc_id``, ``bytes``) rows, excluding self-pairs."""

    def join_bucket_stats(members: DataFrame, buckets: DataFrame) -> DataFrame:
        return salted_join(
            members, buckets, ["bucket"], spread=F.col("doc_id"), size="size"
        )

    exploded = hashed.select(explode("buckets").alias("bucket"), "doc_id", "bytes")
    size = count("*").alias("size")
    shared = materialize(
        exploded.groupBy("bucket").agg(size).filter(F.col("size") > 1), "buckets"
    )
    total_size = F.sum("size").over(Window.partitionBy("doc_id"))
    members = join_bucket_stats(exploded, shared).select(
        *exploded.columns, total_size.alias("company")
    )
    members = materialize(members, "members")
    pivot = min_by("doc_id", struct(-F.col("company"), "doc_id")).alias("pivot")
    with_pivot = join_bucket_stats(members, members.groupBy("bucket").agg(pivot, size))
    pairs = with_pivot.filter(F.col("doc_id") != F.col("pivot")).select(
        "pivot", "doc_id", "bytes"
    )
    return materialize(pairs.distinct(), "pivots")


def _with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = df.join(clusters.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    pairs = members.select("doc_id", "pivot")
    pair_counts = pairs.groupBy("pivot").agg(count("*").alias("partners"))
    pivots = texts.toDF("pivot", "pivot_text").join(pair_counts, "pivot")
    text_pairs = salted_join(
        pairs.join(texts, "doc_id"),
        pivots,
        ["pivot"],
        spread=F.col("doc_id"),
        size="partners",
    )
    return text_pairs.mapInArrow(
        partial(_verify_pairs, rule=rule), "doc_id long, pivot long"
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = Texts.of(batch["text"]).lengths + Texts.of(batch["pivot_text"]).lengths
        for chunk in arrays.split_by_weight(sizes, arrays.CHUNK_BYTES):
            pairs = batch[chunk]
            left = Bags.of(Texts.of(pairs["text"]), rule.shingle_words)
            right = Bags.of(Texts.of(pairs["pivot_text"]), rule.shingle_words)
            (left_hashes, left_rows), (right_hashes, right_rows) = (
                left.unrolled(),
                right.unrolled(),
            )
            right_keys = np.sort(right_hashes + arrays.mix64(right_rows))
            matches, _ = arrays.lookup_sorted(
                right_keys, left_hashes + arrays.mix64(left_rows)
            )
            overlap = np.bincount(left_rows[matches], minlength=len(pairs))
            similar = _is_similar(overlap, left.sizes + right.sizes, rule)
            yield pairs.select(["doc_id", "pivot"]).filter(similar)


def _find_cross_cluster_edges(
    members: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    rule: SimilarityRule,
    side_docs: int,
) -> DataFrame:
    """Find edges between clusters that share a pivot but were not merged by pivot verification."""
    weight = greatest(lit(1 / side_docs), F.col("bytes") / _SIDE_BYTES)
    members = materialize(
        _with_cluster_id(members, clusters).withColumn("weight", weight), "classified"
    )
    grids = materialize(_compute_grid_sizes(members), "grids")
    entries = _build_grid_entries(members, grids)
    is_large = F.col("grid_rows") > _FEW_GRID_ROWS
    if not grids.filter(is_large).isEmpty():
        large_grid_entries = materialize(entries.filter(is_large), "crowd")
        docs = (
            large_grid_entries.select("doc_id", "class_id")
            .distinct()
            .join(texts, "doc_id")
        )
        bounds = compute_overlap_bounds(docs, rule.similarity, rule.shingle_words)
        entries = entries.filter(~is_large).union(
            prune_grid_entries(large_grid_entries, bounds)
        )
    cells = entries.join(texts, "doc_id").select(
        *GRID_KEYS, "asks", "class_id", "text", inline(_assign_grid_cells())
    )
    return cells.groupBy(*GRID_KEYS, "grid_row", "grid_column").applyInArrow(
        lambda cell: _compare_cell(cell, rule), "class_id long, root long"
    )


def _compute_grid_sizes(members: DataFrame) -> DataFrame:
    """Return the largest cluster and the grid dimensions for each pivot with multiple clusters."""
    cluster_stats = members.groupBy("pivot", "class_id").agg(
        count("*").alias("docs"), F.sum("weight").alias("weight")
    )
    return (
        cluster_stats.groupBy("pivot")
        .agg(
            F.max(struct("docs", "class_id", "weight")).alias("main"),
            *(F.sum(name).alias(name) for name in ("docs", "weight")),
        )
        .filter(F.col("docs") > F.col("main.docs"))
        .select(
            "pivot",
            "docs",
            F.col("main.class_id").alias("main_class"),
            ceil(F.col("weight") - F.col("main.weight")).alias("grid_rows"),
            ceil("weight").alias("grid_columns"),
        )
    )


def _build_grid_entries(members: DataFrame, grids: DataFrame) -> DataFrame:
    """Emit each member as a target, and also as a query (``asks``) if outside the main cluster."""
    joined = salted_join(members, grids, ["pivot"], spread=F.col("doc_id"), size="docs")
    sides = array_distinct(array(lit(False), F.col("class_id") != F.col("main_class")))
    entries = joined.withColumn("asks", explode(sides)).withColumn("quarter", lit(0))
    return entries.drop("bytes", "docs", "main_class")


def _assign_grid_cells() -> Column:
    """Replicate each query entry across one grid row, and each target entry down one column."""

    def hash_index(size_col: str) -> Column:
        return pmod(xxhash64("doc_id"), F.col(size_col))

    def all_indices(size_col: str) -> Column:
        return sequence(lit(0), F.col(size_col) - 1)

    def cell(row: Column, column: Column) -> Column:
        return struct(row.alias("grid_row"), column.alias("grid_column"))

    row = transform(
        all_indices("grid_columns"), lambda col: cell(hash_index("grid_rows"), col)
    )
    column = transform(
        all_indices("grid_rows"), lambda row: cell(row, hash_index("grid_columns"))
    )
    return when(F.col("asks"), row).otherwise(column)


def _compare_cell(cell: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Map each non-root cluster to the smallest cluster id it is connected to within the cell."""
    bags = Bags.of(Texts.of(cell["text"]), rule.shingle_words)
    is_query = cell["asks"].to_numpy()
    totals = bags.sizes[is_query][:, None] + bags.sizes[~is_query]
    left, right = np.nonzero(
        _is_similar(_compute_overlap_matrix(bags, is_query), totals, rule)
    )
    cluster_ids, labels = np.unique(cell["class_id"].to_numpy(), return_inverse=True)
    left = labels[is_query][left]
    right = labels[~is_query][right]
    roots = np.arange(len(cluster_ids))
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, np.concatenate([left, right]), np.tile(min_roots, 2))
        roots = roots[roots]
    is_merged = cluster_ids[roots] != cluster_ids
    return pa.table(
        {"class_id": cluster_ids[is_merged], "root": cluster_ids[roots[is_merged]]}
    )


def _compute_overlap_matrix(bags: Bags, is_left: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every left bag and right bag as a matrix product."""
    shingles, rows = bags.unrolled()
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    left_count = np.bincount(codes[is_left[rows]], minlength=len(codes))
    is_shared = (left_count > 0) & (
        left_count < np.bincount(codes, minlength=len(codes))
    )
    rows = rows[is_shared[codes]]
    codes = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlap = np.zeros((np.count_nonzero(is_left), np.count_nonzero(~is_left)))
    num_shared = np.count_nonzero(is_shared)
    for start in range(0, num_shared, _SHINGLES_AT_ONCE):
        incidence = np.zeros(
            (len(is_left), min(_SHINGLES_AT_ONCE, num_shared - start)), np.float32
        )
        in_chunk = (codes >= start) & (codes < start + _SHINGLES_AT_ONCE)
        incidence[rows[in_chunk], codes[in_chunk] - start] = 1
        overlap += incidence[is_left] @ incidence[~is_left].T
    return overlap


def _is_similar(
    overlap: np.ndarray, totals: np.ndarray, rule: SimilarityRule
) -> np.ndarray:
    return overlap / np.maximum(totals - overlap, 1) >= rule.similarity
