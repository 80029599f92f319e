"""Check BagMinHash against exact weighted Jaccard and clusters against all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from subtrail.llm import arrays, near_dedup
from subtrail.llm.bag_minhash import Bags, signatures
from subtrail.llm.near_dedup import (
    SimilarityRule,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from subtrail.llm.overlap_filter import compute_overlap_bounds
from subtrail.llm.queries import near_duplicates
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import (
    documents,
    random_text,
    make_shingles,
    replace_words,
    split_words,
)


def brute_force(rows):
    rows = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    bags = {text: Counter(make_shingles(split_words(text))) for _, text in rows}
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, text_a), (id_b, text_b) in itertools.combinations(rows, 2):
        a, b = bags[text_a], bags[text_b]
        overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
        if (
            text_a == text_b
            or overlap
            and 5 * overlap >= 4 * (a.total() + b.total() - overlap)
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(members)) for doc_id, members in clusters.items()]


def make_bags(*weight_lists):
    weights = np.array(weight_lists)
    bag_ids, element_ids = np.nonzero(weights)
    offsets = arrays.lengths_to_offsets(np.count_nonzero(weights, axis=1))
    return Bags(arrays.mix64(element_ids + 1), weights[bag_ids, element_ids], offsets)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [10]),
        ([9], [10]),
        ([3, 30, 0], [20, 7, 1]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([10**9, 5], [7 * 10**8, 0]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    num_hashes = 8192
    sig_a, sig_b = signatures(make_bags(one, other), num_hashes)
    jaccard = sum(map(min, one, other)) / sum(map(max, one, other))
    assert (
        abs(np.mean(sig_a == sig_b) - jaccard)
        < 4 * (jaccard * (1 - jaccard) / num_hashes) ** 0.5
    )


def test_union_signature_is_elementwise_minimum():
    a, b = np.random.default_rng(1).integers(40, size=(2, 50))
    sig_a, sig_b, sig_union, sig_empty = signatures(
        make_bags(a, b, np.maximum(a, b), 0 * a), 192
    )
    assert (sig_union == np.minimum(sig_a, sig_b)).all() and np.isinf(sig_empty).all()


def test_edge_case_rows_shingle_weights_and_similarity_threshold(spark):
    text = random_text(1, 200)
    long_text = random_text(2, 40_000)
    line = random_text(3, 30)
    words = random_text(4, 104).split()
    rows = [
        (9, text),
        (9, text),
        (3, replace_words(text, 50)),
        (-4, text.encode().upper().decode()),
        (None, text),
        (10, None),
        (11, ""),
        (12, "?!"),
        (13, "Two words"),
        (14, "two, WORDS."),
        (15, "two words more"),
        (16, long_text),
        (17, replace_words(long_text, 5, 39_000)),
        (18, f"{line} " * 10),
        (19, f"{line} " * 9),
        (20, f"{line} " * 2),
        (21, " ".join(words)),
        (22, " ".join(words[:84])),
        (23, " ".join(words[21:])),
    ]
    expected = brute_force(rows)
    assert {(19, 18), (20, 20), (22, 21), (23, 23), (11, 10), (12, 12)} < set(expected)
    docs = documents(spark, rows)
    assert_rows(cluster_near_duplicates(docs), expected)
    deduped_df = drop_near_duplicates(docs.union(docs.filter("doc_id = 15")))
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(None,), *{(cluster_id,) for _, cluster_id in expected}],
    )


@pytest.mark.parametrize("side_docs", [6, 32])
def test_hot_bucket_keeps_edges_between_non_pivot_documents(
    spark, as_if_large, side_docs
):
    rng = random.Random(1)
    base_text = random_text(1, 150)
    rows = [
        (n, replace_words(base_text, *rng.sample(range(150), 6))) for n in range(40)
    ]
    rows += [
        (100 + n, replace_words(rows[n][1], rng.randrange(150))) for n in range(10, 40)
    ]
    rows += [(200 + n, rows[50][1]) for n in range(60)]
    # With one hash per band, nearly all documents share an LSH bucket in every band.
    rule = SimilarityRule(bands=8, band_size=1)
    assert_rows(
        cluster_near_duplicates(documents(spark, rows), rule, side_docs=side_docs),
        brute_force(rows),
    )


def test_duplicates_linked_only_through_original_skip_grid_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = random_text(1, 150)
    rows = [
        (n, replace_words(original, *rng.sample(range(150), 3))) for n in range(300)
    ]
    monkeypatch.setattr(near_dedup, "_compare_cell", None)
    clusters_df = cluster_near_duplicates(documents(spark, [*rows, (300, original)]))
    assert_rows(clusters_df, [(n, 0) for n in range(301)])


def test_templated_documents_stay_separate_without_grid_comparison(spark, monkeypatch):
    template = random_text(1, 170)
    rows = [(n, f"{template} {random_text(100 + n, 30)}") for n in range(400)]
    monkeypatch.setattr(near_dedup, "_FEW_GRID_ROWS", 0)
    monkeypatch.setattr(near_dedup, "_compare_cell", None)
    assert_rows(
        cluster_near_duplicates(documents(spark, rows)), [(n, n) for n in range(400)]
    )


def test_overlap_bounds_count_only_other_clusters_with_inclusive_threshold(spark):
    words = random_text(4, 104).split()
    long_text = " ".join(words)
    short_text = " ".join(words[:84])
    rows = [
        (1, 1, long_text),
        (2, 1, long_text),
        (3, 3, short_text),
        (4, 4, random_text(5, 50)),
        (5, 5, ""),
    ]
    docs = make_df(spark, rows, "doc_id bigint, class_id bigint, text string")
    assert_rows(
        compute_overlap_bounds(docs, 0.8, 5), [(1, 100, 80), (2, 100, 80), (3, 80, 100)]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dataset):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_dataset, "documents")
    ]
    assert_rows(near_duplicates(spark, small_dataset), brute_force(rows))
