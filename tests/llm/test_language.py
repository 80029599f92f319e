"""Check PPM code lengths against a bytewise reference and predictions against held-out labels."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from subtrail.llm.arrays import Texts
from subtrail.llm.language import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from subtrail.llm.queries import language_id
from tests.helpers import assert_rows, make_df, collect_rows, read_table_rows
from tests.llm.corpora import documents, random_text, with_clashing_columns

ALPHABETS = {"aa": "abcde", "bb": "cdefé"}
SAMPLES = [
    (lang, random_text(seed, 80, alphabet))
    for lang, alphabet in ALPHABETS.items()
    for seed in range(5)
]


def train(spark, rows, **options):
    labelled_df = with_clashing_columns(
        make_df(spark, rows, "lang string, text string")
    )
    return train_language_model(labelled_df, **options)


def extract_contexts(text, order):
    data = b"\n" * order + text.encode()
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def brute_force(train_texts, text, order):
    context_counts = defaultdict(Counter)
    for context, symbol in (
        pair for sample in train_texts for pair in extract_contexts(sample, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][symbol] += 1
    bits = 0.0
    for context, symbol in extract_contexts(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for candidate, n in counts.items() if candidate not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(symbol, len(counts)))
            if symbol in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_brute_force(spark, order):
    model = train(
        spark, [*SAMPLES, (None, "unlabelled"), ("aa", None), ("cc", "")], order=order
    )
    texts = [random_text(9, 40, "abcdefé"), "", "a", "zz 漢", SAMPLES[0][1]]
    train_sets = [
        [text for lang, text in SAMPLES if lang == target_lang]
        for target_lang in ALPHABETS
    ]
    expected = [
        [brute_force(train_texts, text, order) for train_texts in train_sets]
        for text in texts
    ]
    assert np.allclose(model.code_lengths(Texts.of(pa.array(texts))), expected)


@pytest.mark.parametrize("max_grams", [600, 10**6])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_grams):
    tree = train(spark, SAMPLES, max_grams=max_grams).trees["aa"]
    for context in (b"abc", b"e a", b"zza", b"zzz"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_filter_keeps_short_text_with_rare_token_in_large_corpus(spark):
    # The token is synthetic test data.
    text = f"{random_text(30, 8, ALPHABETS['aa'])} 9Q86Z081884X7K659W2M"
    text_by_lang = {
        lang: random_text(31, 2000, alphabet) for lang, alphabet in ALPHABETS.items()
    }
    rows = [
        (lang, f"{sample} " * 100)
        for lang, sample in text_by_lang.items()
        for _ in range(4)
    ]
    model = train(spark, [*rows, ("aa", text)])
    assert_rows(
        filter_by_language_confidence(documents(spark, [(1, text)]), model).select(
            "doc_id"
        ),
        [(1,)],
    )


def test_model_at_max_grams_limit_is_not_pruned(spark):
    ngrams = {
        (lang, *pair) for lang, text in SAMPLES for pair in extract_contexts(text, 3)
    }
    texts = Texts.of(pa.array([text for _, text in SAMPLES]))
    bits = train(spark, SAMPLES, max_grams=len(ngrams)).code_lengths(texts)
    train_texts = [text for lang, text in SAMPLES if lang == "aa"]
    assert np.allclose(
        bits[:, 0], [brute_force(train_texts, text, 3) for _, text in SAMPLES]
    )


@pytest.mark.parametrize("max_grams", [200, 600])
def test_pruning_preserves_low_order_context_counts(spark, caplog, max_grams):
    rows = [*SAMPLES, ("aa", "a1 b2 c3")]
    full_tree, pruned_tree = (
        train(spark, rows, max_grams=n).trees["aa"] for n in (10**6, max_grams)
    )
    assert "max_grams leaves" in caplog.text
    for context in (b"zza", b"zz1", b"zzz"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.allclose(
            pruned_tree.code_lengths(ngrams), full_tree.code_lengths(ngrams)
        )


def test_handles_edge_case_rows_and_scores_long_text_in_full(spark):
    model = train(spark, SAMPLES)
    aa_text, bb_text = (
        random_text(20, 2000, alphabet) for alphabet in ALPHABETS.values()
    )
    cases = [
        (1, aa_text, "aa"),
        (1, aa_text, "aa"),
        (None, bb_text, "bb"),
        (2, f"{aa_text} " * 190 + f"{bb_text} " * 300, "bb"),
        (3, None, "und"),
        (4, "", "und"),
        (5, "12 + 34 😀", "und"),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    predictions_df = identify_languages(docs, model).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows(
        predictions_df,
        [(doc_id, lang, float(lang != "und")) for doc_id, _, lang in cases],
    )
    filtered_df = filter_by_language_confidence(
        docs.union(documents(spark, [(6, "漢字" * 50)])), model
    )
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id"), [case[:1] for case in cases[:4]])


def test_ties_and_empty_tables(spark):
    docs = documents(spark, [(1, "same")])
    tied_model = train(spark, [("zz", "same text"), ("aa", "same text")])
    assert identify_languages(docs, tied_model).first()[1:3] == ("aa", 0.5)
    assert filter_by_language_confidence(docs, tied_model).collect() == []
    assert identify_languages(documents(spark, []), tied_model).collect() == []
    assert collect_rows(identify_languages(docs, train(spark, []))) == [
        (1, "und", 0.0, None)
    ]


def test_query_is_accurate_without_held_out_label_leakage(
    spark, medium_dataset, tmp_path
):
    rows = read_table_rows(medium_dataset, "documents")
    held_out = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1
    }
    relabelled = [
        row | {"lang": "xx"} if row["doc_id"] in held_out else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    predictions = language_id(spark, str(tmp_path)).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.held_out} == set(held_out)
    assert sum(
        held_out.get(row.doc_id) == row.lang_pred for row in predictions
    ) >= 0.97 * len(held_out)
