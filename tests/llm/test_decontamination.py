"""Tests for Wu-Manber search and contamination detection against a brute-force window scan."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from subtrail.llm.decontamination import drop_contaminated, find_contamination
from subtrail.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from subtrail.llm.wu_manber import PatternTable
from tests.helpers import assert_matches_sql, assert_rows, get_executed_plan, make_df
from tests.llm.corpora import (
    documents,
    random_text,
    with_clashing_columns,
    replace_words,
    split_words,
)


def benchmark(spark, items):
    return with_clashing_columns(make_df(spark, items, "item_id bigint, text string"))


def brute_force(rows, items):
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item in items:
            item_words = split_words(item)
            width = min(13, len(item_words))
            windows = {
                tuple(item_words[i : i + width])
                for i in range(len(item_words) - width + 1)
                if item_words
            }
            for i in range(len(words) - width + 1):
                if tuple(words[i : i + width]) in windows:
                    matched_positions.update(range(i, i + width))
                    matched_ids.add(item_id)
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(matched_positions), item_ids, 0 < len(
            words
        ) <= 20 * len(matched_positions)


@given(st.integers(1, 6), st.integers(2, 9), st.integers(0, 400), st.randoms())
def test_search_finds_all_occurrences(width, alphabet_size, length, rng):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    patterns = np.unique(np_rng.integers(alphabet_size, size=(30, width)), axis=0)
    text = np_rng.integers(alphabet_size, size=length)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = [(pos, tuple(text[pos : pos + width])) for pos in range(length)]
    expected = [
        (pos, pattern_ids[window]) for pos, window in windows if window in pattern_ids
    ]
    assert sorted(zip(*PatternTable(patterns).search(text))) == expected


@pytest.mark.parametrize("options", [{}, {"part_bytes": 250}])
def test_edge_case_documents_and_benchmark_items(spark, options):
    long_item = random_text(1, 30)
    short_item = random_text(2, 13)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (2, short_item),
        (3, "Äb C"),
        (4, ""),
        (5, None),
    ]
    items += [(None, "nameless item"), (6, "?!"), (7, "a a a")]
    rows = [
        (
            1,
            f"{random_text(3, 50)} {long_item.replace(' ', ',  ')} {random_text(4, 50)}",
        ),
        (2, replace_words(long_item, 15)),
        (3, f"{short_item} {random_text(5, 247)}"),
        (4, f"{short_item} {random_text(5, 248)}"),
        (5, " ".join(short_item.split()[:7])),
        (6, " ".join(short_item.split()[7:])),
        (7, "ÄB_c äb c"),
        (7, "ÄB_c äb c"),
        (None, "A NAMELESS item"),
        (8, None),
        (9, ""),
        (10, f"{random_text(6, 60_000)} a a a a a"),
    ]
    docs = documents(spark, rows).coalesce(1)
    benchmark_df = benchmark(spark, items)
    expected = list(brute_force(rows, items))
    assert [row[-1] for row in expected[2:6]] == [True, False, False, False]
    assert_rows(find_contamination(docs, benchmark_df, **options), expected)
    clean_df = drop_contaminated(docs, benchmark_df, **options)
    assert clean_df.columns == docs.columns
    expected_clean = [
        row for row, contamination in zip(rows, expected) if not contamination[-1]
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected_clean)


def test_varying_item_lengths_with_small_vocabulary(spark):
    rng = random.Random(1)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(4, 20)]
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(60)]
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows(result, brute_force(rows, items))


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_tables(spark, rows, items):
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows(result, brute_force(rows, items))


def test_query_matches_sql_without_shuffle(spark, small_dataset):
    result = benchmark_contamination(spark, small_dataset)
    assert_matches_sql(result, small_dataset, BENCHMARK_CONTAMINATION_SQL)
    plan = get_executed_plan(result)
    assert "Exchange" not in plan and plan.count("mapped(") == 1
