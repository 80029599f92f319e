"""Compare the pruned top-k search with brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from subtrail.llm import top_k
from subtrail.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from subtrail.llm.top_k import quantize, top_inner_products
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force(queries, candidates, k):
    valid_queries, valid_candidates = (
        {
            (n, tuple(vector))
            for n, vector in rows
            if n is not None and vector is not None
        }
        for rows in (queries, candidates)
    )
    for query_id, query in valid_queries:
        scored = [
            (-sum(map(math.prod, zip(query, vec))), n)
            for n, vec in valid_candidates
            if n != query_id
        ]
        yield from (
            (query_id, rank + 1, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k])
        )


@pytest.mark.parametrize(("width", "spread"), [(3, 2), (64, 1000), (70, 2**27)])
def test_blocked_search_handles_ties_and_duplicates(spark, width, spread):
    values = np.random.default_rng(width).integers(-spread, spread, (600, width))
    values[::3] = values[0]
    values[1::50] = values[0] + (np.arange(width) == 1)
    rows = list(enumerate(values.tolist()))
    block_sizes = {"queries_per_block": 12, "candidates_per_block": 250}
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::20]),
        make_vectors_df(spark, rows),
        10,
        **block_sizes
    )
    assert_rows(result_df, brute_force(rows[::20], rows, 10))


def test_handles_edge_case_vectors_and_fewer_candidates_than_k(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, None),
        (None, [9]),
        (5, [1] * 5000),
    ]
    df = make_vectors_df(spark, rows)
    assert_rows(top_inner_products(df, df, 10), brute_force(rows, rows, 10))


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries, candidates in (
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ):
        assert top_inner_products(queries, candidates, 3).collect() == []


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = spark.createDataFrame([(row,) for row in rows], "vector array<float>")
    actual = [row[0] for row in df.select(quantize(col("vector"), 1024)).collect()]
    assert actual == [[512, -1], [], None, None, None, None, None]


def test_score_bounds_prune_most_pairs(monkeypatch):
    rng = np.random.default_rng(1)
    values = np.repeat(rng.integers(-500, 500, (4000, 8)), 8, axis=1)
    values += rng.integers(20, size=values.shape)
    table = pa.table({"vec_id": range(4000), "vector": values.tolist()})
    original_prune, pair_counts = top_k._survivors, []

    def prune_spy(*args):
        pairs = original_prune(*args)
        pair_counts.append(len(pairs[0]))
        return pairs

    monkeypatch.setattr(top_k, "_survivors", prune_spy)
    assert len(top_k._search_cell(table[:40], table, 10)) == 400
    assert sum(pair_counts) < 0.05 * 40 * 4000


def test_nearest_vectors_matches_sql(spark, large_dataset):
    assert_matches_sql(
        nearest_vectors(spark, large_dataset), large_dataset, NEAREST_VECTORS_SQL
    )
