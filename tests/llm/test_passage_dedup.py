"""Check compact windows and passage deduplication against brute-force hashing and comparison."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from subtrail.llm import arrays
from subtrail.llm import passage_dedup as dedup
from subtrail.llm.blocks import BlockedCorpus, KeyOccurrences
from subtrail.llm.compact_windows import build_compact_windows
from subtrail.llm.passage_dedup import PassageRule, remove_repeated_passages
from subtrail.llm.queries import passage_dedup
from tests.helpers import (
    assert_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
    work_done,
)
from tests.llm.corpora import (
    documents,
    random_text,
    make_shingles,
    replace_words,
    split_words,
)


def removed_words(text, spans):
    matches = re.finditer(rb"[0-9A-Za-z\x80-\xff]+", text.encode())
    return {
        n
        for n, word in enumerate(matches)
        if any(a <= word.start() < b for a, b in spans)
    }


def patterns_of(shingle):
    """Return every variant of the shingle with one word replaced by a wildcard."""
    return {(*shingle[:pos], "*", *shingle[pos + 1 :]) for pos in range(5)}


def candidate_prefixes(words, pos):
    """Yield source prefix patterns for a duplicate covering ``pos`` with an edit near its start."""
    for edit_pos in range(pos, pos + 5):
        for min_context, num_replaced, replacement in [
            (1, 1, ["*"]),
            (2, 1, []),
            (2, 0, ["*"]),
        ]:
            start = min(pos, edit_pos - min_context)
            prefix = [
                *words[start:edit_pos],
                *replacement,
                *words[edit_pos + num_replaced : edit_pos + 5],
            ]
            if start >= 0:
                yield tuple(prefix[:5]) if replacement else (*prefix[:4], "*")


def brute_force(rows, threshold):
    """Yield each document's ID and the word positions of its duplicate passages.

    A duplicate has Jaccard similarity of at least ``threshold`` to a passage in an earlier
    document, and both of its ends match wildcard patterns from earlier documents.
    """
    seen_passages = []
    inverted_index = {}
    seen_patterns = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        shingles, reversed_words = make_shingles(words), words[::-1]
        passages = [
            frozenset(shingles[pos : pos + 46]) for pos in range(len(shingles) - 45)
        ]
        removed_positions = set()
        for pos, passage in enumerate(passages):
            suffixes = (
                prefix[::-1]
                for prefix in candidate_prefixes(reversed_words, len(words) - pos - 50)
            )
            if seen_patterns.intersection(
                candidate_prefixes(words, pos)
            ) and seen_patterns.intersection(suffixes):
                candidates = (
                    seen_passages[n]
                    for shingle in passage
                    for n in inverted_index.get(shingle, ())
                )
                if any(
                    len(passage & other) >= threshold * len(passage | other)
                    for other in candidates
                ):
                    removed_positions.update(range(pos, pos + 50))
        for passage in set(passages):
            for shingle in passage:
                inverted_index.setdefault(shingle, []).append(len(seen_passages))
            seen_passages.append(passage)
        seen_patterns.update(*map(patterns_of, shingles))
        yield doc_id, removed_positions


@given(
    st.lists(st.lists(st.integers(1, 12), max_size=40), min_size=1), st.integers(1, 8)
)
def test_compact_windows_match_minhash_of_every_passage(texts, width):
    tokens = arrays.mix64(
        np.array([token for text in texts for token in text], np.int64)
    )
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    token_hashes = build_compact_windows(
        tokens, np.arange(len(tokens) + 1), 1, seed=3
    ).value
    first, stop, _, min_hashes = build_compact_windows(tokens, offsets, width, seed=3)
    actual = list(
        zip(arrays.ranges(first, stop - first), np.repeat(min_hashes, stop - first))
    )
    starts = [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - width + 1)
    ]
    assert actual == [(pos, token_hashes[pos : pos + width].min()) for pos in starts]


def test_exact_and_edited_passages_match_brute_force(spark):
    rng = random.Random(1)
    source = random_text(1, 2500).split()
    rows = [(0, " ".join(source))]
    for n in range(1, 40):
        start = rng.randrange(2400) if n > 8 else 990 + 8 * n
        passage = source[start : start + rng.choice([40, 49, 50, 51, 70, 120])]
        edit_pos = rng.randrange(len(passage))
        passage[edit_pos : edit_pos + rng.randrange(2)] = [f"new{n}"] * rng.randrange(2)
        rows.append(
            (
                n,
                f"{random_text(100 + n, 30)} {' '.join(passage)} {random_text(200 + n, n % 3 * 20)}",
            )
        )
    texts = dict(rows)
    result = remove_repeated_passages(
        documents(spark, rows), block_bytes=10_000
    ).collect()
    actual = {row.doc_id: removed_words(texts[row.doc_id], row.spans) for row in result}
    assert actual == dict(brute_force(rows, 0.8))
    assert sum(map(bool, actual.values())) > 20


def test_hot_passage_is_salted_and_kept_once(spark):
    passage = random_text(1, 60)
    rows = [
        (n, f"{random_text(100 + n, 20)}. {passage}. {random_text(500 + n, 20)}")
        for n in range(120)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), docs_per_salt=7, block_bytes=9000
    )
    expected = [(n, text.replace(passage, ""), (0,)) for n, text in rows[1:]]
    assert_rows(
        result.select("doc_id", "text", "source_ids"), [(*rows[0], ()), *expected]
    )


def test_earlier_partial_matches_do_not_mask_long_exact_duplicate(spark):
    line = f"{random_text(1, 9)} "
    rows = [
        (n, f"{random_text(100 + n, 50)} {line * 4}{random_text(300 + n, 50)}")
        for n in range(150)
    ]
    result = remove_repeated_passages(
        documents(spark, [*rows, (200, line * 12), (201, line * 12)])
    )
    assert_rows(result.filter("size(spans) > 0").select("doc_id", "text"), [(201, " ")])


def test_finds_exact_duplicates_when_earlier_partial_matches_cover_all_shingles(spark):
    passages = [random_text(700 + n, 50) for n in range(12)]
    prefixes = [passage.rpartition(" ")[0] for passage in passages]
    suffixes = [passage.partition(" ")[2] for passage in passages]
    # Each source document also contains the prefix and suffix, one tile before the full passage.
    sources = [
        f"{prefix} {random_text(800 + n, 60)} {suffix} {random_text(900 + n, 1100)} {passage}"
        for n, (prefix, suffix, passage) in enumerate(zip(prefixes, suffixes, passages))
    ]
    earlier_texts = prefixes[:8] + suffixes[:8] + sources

    def make_padded_rows(texts):
        return [
            (n, f"{random_text(1000 + n, 60)} {text} {random_text(2000 + n, 60)}")
            for n, text in enumerate(texts)
        ]

    docs = documents(spark, make_padded_rows(earlier_texts + passages * 3))
    deduped_df = remove_repeated_passages(
        docs, PassageRule(similarity=1.0), block_bytes=40_000
    )
    assert_rows(
        deduped_df.select("doc_id", "text"), make_padded_rows(earlier_texts + [""] * 36)
    )


@pytest.mark.parametrize("line_words, docs_per_salt", [(40, 500), (44, 20)])
def test_near_duplicates_with_frequent_prefix_match_brute_force(
    spark, line_words, docs_per_salt
):
    line = random_text(1, line_words)
    sources = [f"{line} {random_text(3000 + n, 10)}" for n in range(30)]
    texts = [
        f"{random_text(1000 + n, 12)} {line} {random_text(2000 + n, 12)}"
        for n in range(300)
    ]
    texts += sources + [replace_words(source, line_words + 4) for source in sources]
    rows = list(enumerate(texts))
    options = {"docs_per_salt": docs_per_salt, "block_bytes": 50_000}
    result = remove_repeated_passages(documents(spark, rows), **options).collect()
    actual = {row.doc_id: removed_words(texts[row.doc_id], row.spans) for row in result}
    assert actual == dict(brute_force(rows, 0.8))
    source_ids_by_doc = {row.doc_id: row.source_ids for row in result if row.spans}
    assert source_ids_by_doc == {330 + n: [300 + n] for n in range(30)}


def test_short_duplicate_with_edit_near_boundary_is_fully_removed(spark):
    source = random_text(1, 6000).split()
    edits = [(["changed"], 1, offset) for offset in range(1, 5)]
    edits += [
        (replacement, num_replaced, offset)
        for replacement, num_replaced in [(["added"], 0), ([], 1)]
        for offset in range(2, 5)
    ]
    duplicates = []
    for length, (replacement, num_replaced, offset), from_end in product(
        [50, 52, 54], edits, [False, True]
    ):
        words = source[70 * len(duplicates) :][
            : length - len(replacement) + num_replaced
        ]
        edit_pos = len(words) - offset - num_replaced if from_end else offset
        words[edit_pos : edit_pos + num_replaced] = replacement
        duplicates.append(" ".join(words))

    def make_padded_rows(indexed_texts):
        rows = [
            (n, f"{random_text(100 + n, 9)} {text} {random_text(300 + n, 9)}")
            for n, text in indexed_texts
        ]
        return [(-1, " ".join(source)), *rows]

    too_short = (len(duplicates), " ".join(source[5500:5549]))
    result = remove_repeated_passages(
        documents(spark, make_padded_rows([*enumerate(duplicates), too_short]))
    )
    expected = make_padded_rows([*enumerate([""] * len(duplicates)), too_short])
    assert_rows(result.select("doc_id", "text"), expected)


def test_shuffle_size_is_bounded_without_duplicates(spark):
    rows = [(n, random_text(n, 1000)) for n in range(200)]
    with work_done(spark) as metrics:
        assert_rows(
            remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"),
            rows,
        )
    assert metrics["shuffled_bytes"] < 2 * sum(len(text.encode()) for _, text in rows)


def test_detects_duplicate_bare_keys_within_and_across_blocks(spark):
    def extract_keys(block):
        empty = np.zeros(0, np.int64)
        return KeyOccurrences(
            arrays.mix64(empty), empty, empty, arrays.mix64(block.texts.lengths)
        )

    def flag_duplicates(block, shared_keys):
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "recurs": shared_keys.recur(extract_keys(block).bare),
            }
        )

    lengths = random.Random(1).choices(range(600), k=600)
    corpus = BlockedCorpus(
        documents(spark, enumerate("x" * n for n in lengths)), 20_000
    )
    result = corpus.map_with_shared_keys(
        extract_keys, flag_duplicates, "doc_id long, recurs boolean"
    )
    counts = Counter(lengths)
    assert_rows(result, enumerate(counts[length] > 1 for length in lengths))


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 8))
def test_sliding_distinct_count_matches_brute_force(tokens, width):
    prev_occurrences = dedup._previous(arrays.mix64(np.array(tokens, np.int64)))
    expected = [len(set(tokens[pos : pos + width])) for pos in range(len(tokens))]
    assert dedup._sliding_distinct_count(prev_occurrences, width).tolist() == expected


@pytest.mark.parametrize(("period", "edited"), [(50, (20, 22)), (28, (24,))])
def test_similar_texts_avoid_all_pairs_comparison(monkeypatch, period, edited):
    # The edits keep similarity below the threshold, but all texts share a prefix and suffix.
    words = (random_text(1, period).split() * 2)[:50]
    texts = [
        " ".join(
            f"{word}{n}" if pos in edited else word for pos, word in enumerate(words)
        )
        for n in range(200)
    ]
    texts = ["la " * 50, *texts, replace_words(texts[77], 40)]
    base_entry = {
        "cell": 0,
        "block": 0,
        "start": 0,
        "suspects": [{"first": 0, "stop": 1}],
    }
    grid_entries = [
        base_entry | {"row": n, "doc_id": n, "excerpt": text}
        for n, text in enumerate(texts)
    ]
    query_counts = []
    original_find_copies = dedup._find_copies

    def spy_find_copies(queries, *args):
        query_counts.append(len(queries.offsets) - 1)
        return original_find_copies(queries, *args)

    monkeypatch.setattr(dedup, "_find_copies", spy_find_copies)
    spans = dedup._compare_grid_entries(
        pa.RecordBatch.from_pylist(grid_entries), PassageRule()
    )
    assert_rows(spans.select(["row", "source_id"]), [(201, 78)])
    assert sum(query_counts) == 1


def test_edge_case_rows(spark):
    text = random_text(1, 80)
    long_text = random_text(2, 120_000)
    passage = random_text(3, 60)
    uppercase_text = text.encode().upper().decode().replace(" ", ", ")
    cases = [
        (None, text, text),
        (1, text, text),
        (1, text, text),
        (2, f"({uppercase_text})", "()"),
        (3, None, ""),
        (4, "", ""),
        (5, long_text, long_text),
        (6, replace_words(long_text, 60_000), ""),
        (7, f"{passage} {passage}", f"{passage} {passage}"),
        (8, "la " * 5000, "la " * 5000),
        (9, "la " * 3000, " "),
        (10, "do re " * 40 + random_text(4, 60), "do re " * 40 + random_text(4, 60)),
        (11, "re do " * 400, " "),
    ]
    result = remove_repeated_passages(documents(spark, [case[:2] for case in cases]))
    assert_rows(result.select("doc_id", "text"), [case[::2] for case in cases])


@pytest.mark.parametrize("rows", [[], [(None, "")], [(1, "few words")]])
def test_tables_without_passages_are_unchanged(spark, rows):
    result = remove_repeated_passages(documents(spark, rows))
    assert collect_rows(result) == [(*row, (), ()) for row in rows]


def test_query_removes_exact_duplicates_and_preserves_clean_documents(
    spark, small_dataset
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(small_dataset, "documents")
    }
    result = passage_dedup(spark, small_dataset)
    assert get_executed_plan(result).count("FileScan") == 1
    seen = {50: set(), 20: set()}
    for row in sorted(result.collect()):
        input_words, output_words = split_words(texts[row.doc_id]), split_words(
            row.text
        )
        assert seen[50].isdisjoint(make_shingles(output_words, 50))
        if seen[20].isdisjoint(make_shingles(input_words, 20)):
            assert (row.text, row.n_removed, row.source_ids) == (
                texts[row.doc_id],
                0,
                [],
            )
        for size, passages in seen.items():
            passages.update(
                shingle
                for shingle in make_shingles(input_words, size)
                if len(shingle) == size
            )
