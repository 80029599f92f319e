"""Queries that run each corpus operator on a full dataset table with production settings.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``benchmark`` (``item_id``,
``text``), ``embeddings`` (``vec_id``, ``embedding``) and ``conversations`` (``conv_id``, ``turn``,
``role``, ``text``). Large outputs are replaced with checksums so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from subtrail.llm import columns
from subtrail.llm.chat import render_per_participant
from subtrail.llm.decontamination import find_contamination
from subtrail.llm.language import identify_languages, train_language_model
from subtrail.llm.near_dedup import cluster_near_duplicates
from subtrail.llm.packing import pack_documents
from subtrail.llm.passage_dedup import remove_repeated_passages
from subtrail.llm.secret_scan import PATTERN_KINDS, scan_secrets
from subtrail.llm.sharding import assign_shards
from subtrail.llm.suffix_dedup import remove_repeated_strings
from subtrail.llm.top_k import quantize, top_inner_products
from subtrail.sources.dataset import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a dataset table from Parquet."""
    return spark.read.parquet(table_path(dataset_dir, name))


def default_tokenizer() -> str:
    """Return the path of the production tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document and hash the remaining text."""
    return remove_repeated_strings(
        read_table(spark, sf_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def tiered_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into full sequences of 256, 1024 or 2048 tokens, one row per segment."""
    docs = read_table(spark, sf_dir, "documents")
    segments = pack_documents(docs, default_tokenizer(), end_id=END_OF_DOCUMENT)
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation and its mask once per participant, casting them as the assistant."""
    return render_per_participant(read_table(spark, sf_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 13-gram."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ')
                FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS passage
    FROM split WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id AS doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
                FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = doc_id WHERE NOT is_item
"""


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near duplicate in an earlier document."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        removed_bytes.alias("n_removed"),
        _count("spans").alias("n_spans"),
        "source_ids",
        "text",
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secret spans, and count and hash those that match known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign all documents to 16 contiguous shards of nearly equal size in bytes."""
    return assign_shards(read_table(spark, sf_dir, "documents"), shards=16).select(
        "doc_id",
        "size",
        crc32(columns.text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each id divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose multisets of five-word shingles have a similarity of at least 0.8."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def _count(array: Column | str) -> Column:
    return size(array).cast("long")
