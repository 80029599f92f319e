"""Check induced suffix sorting and exact substring deduplication against brute-force references."""

import hashlib
import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtrail.llm.induced_sort import sort_suffixes
from subtrail.llm.queries import suffix_array_dedup
from subtrail.llm.spill import BucketQueue, Workspace
from subtrail.llm.suffix_dedup import remove_repeated_strings
from tests.helpers import assert_rows, get_executed_plan, read_table_rows
from tests.llm.corpora import documents, random_text, replace_words

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80).map(bytes)


def brute_force(rows, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for pos in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[pos : pos + width], doc_id)
    for doc_id, data in encoded:
        duplicate_mask = [False] * len(data)
        for pos in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[pos : pos + width]] < doc_id
            ):
                duplicate_mask[pos : pos + width] = [True] * width
        runs = [
            list(run)
            for is_duplicate, run in itertools.groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), tuple((run[0], run[-1] + 1) for run in runs), deduped


@settings(deadline=None, max_examples=150)
@given(
    SMALL_ALPHABET_BYTES,
    st.integers(1, 3),
    st.sampled_from([1, 9, 50]),
    st.sampled_from([64, 2048, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_brute_force(
    pattern, repeats, max_lcp, memory_bytes
):
    text = pattern * repeats
    chunks = sort_suffixes(
        np.frombuffer(text, np.uint8), max_lcp, Workspace(memory_bytes)
    )
    actual = [pair for positions, lcp in chunks for pair in zip(positions, lcp)]
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    common_prefixes = [
        os.path.commonprefix([text[a:], text[b:]])
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert actual == [
        (pos, min(max_lcp, len(prefix)))
        for pos, prefix in zip(suffix_array, common_prefixes)
    ]


def test_sort_peak_memory_is_well_below_suffix_array_size():
    text = np.frombuffer((random_text(1, 50_000) * 2).encode(), np.uint8)
    tracemalloc.start()
    position_sum = sum(
        int(positions.sum())
        for positions, _ in sort_suffixes(text, 50, Workspace(1 << 18))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert position_sum == len(text) * (len(text) - 1) // 2
    assert peak_bytes < 10 * len(text) / 2


def test_bucket_queue_preserves_order_across_spills():
    with BucketQueue(Workspace(64)) as queue:
        for start in range(0, 100, 5):
            queue.push(start % 2, np.arange(start, start + 5))
        fifo_chunks = queue.drain(0)
        lifo_chunks = queue.drain(1, newest_first=True)
        assert np.concatenate(list(fifo_chunks)).tolist() == [
            n for n in range(100) if n % 10 < 5
        ]
        assert np.concatenate(list(lifo_chunks)).tolist() == [
            n for n in range(99, 0, -1) if n % 10 > 4
        ]


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 4000, "memory_bytes": 1 << 14, "hot_occurrences": 25}],
)
def test_edge_case_rows_and_hot_passages(spark, options):
    text = random_text(1, 200)
    passage = random_text(2, 30)
    long_text = random_text(3, 15_000)
    rows = [
        (5, text),
        (-3, replace_words(text, 20, 90)),
        (6, text),
        (6, text),
        (None, text),
        (None, random_text(4, 40)),
        (7, random_text(4, 40)),
        (8, None),
        (9, ""),
        (10, "a" * 400),
        (11, "a" * 49),
        (12, "a" * 50),
        (13, random_text(5, 40) * 2),
        (14, random_text(6, 40)),
        (14, random_text(6, 40) + " and more"),
        (15, long_text),
        (2**63 - 1, replace_words(long_text, 7000)),
        *(
            (
                100 + n,
                f"{random_text(100 + n, 9)} {passage} {random_text(200 + n, n % 5)}",
            )
            for n in range(40)
        ),
        *(
            (200 + n, f"{random_text(7, 20)} {random_text(300 + n, 9)}")
            for n in range(20)
        ),
    ]
    assert_rows(
        remove_repeated_strings(documents(spark, rows), **options),
        brute_force(rows, 50),
    )


@pytest.mark.parametrize("width", [1, 7, 16])
def test_dense_duplicates_do_not_cross_document_boundaries(spark, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("aé", k=rng.randrange(60)))) for n in range(80)]
    result = remove_repeated_strings(documents(spark, rows), width, block_bytes=2000)
    assert_rows(result, brute_force(rows, width))


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "short")]])
def test_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_rows(remove_repeated_strings(documents(spark, rows)), brute_force(rows, 50))


def test_query_shuffles_texts_once(spark, small_dataset):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_dataset, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force(rows, 50)
    ]
    result = suffix_array_dedup(spark, small_dataset)
    assert get_executed_plan(result).count("FileScan") == 1
    assert_rows(result, expected)
