"""Tests for each stage of the corpus pipeline. The password is synthetic test data."""

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from subtrail.llm.queries import default_tokenizer
from subtrail.sources.scratch import materialize
from tests.helpers import make_arrow_table, assert_rows, make_df
from tests.llm.corpora import random_text, with_clashing_columns, replace_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = random_text(1, 30)
TEXTS = {
    1: random_text(2, 200),
    2: replace_words(random_text(2, 200), 100),
    3: f"{random_text(3, 100)} {BENCHMARK_ITEM}",
    4: f"{random_text(4, 100)} password = hunter2hunter2 {random_text(5, 20)}",
    5: "1234 5678",
    6: None,
    7: "",
    8: random_text(6, 20_000),
    None: random_text(7, 50),
}
ROWS = [
    (doc_id, text, "en", None, text and len(text) or None)
    for doc_id, text in TEXTS.items()
]
ROWS += [ROWS[0], (9, random_text(8, 80), None, "web", None)]
REDACTED = f"{random_text(4, 100)} [REDACTED] {random_text(5, 20)}"


def write_corpus(dataset_dir, rows):
    pq.write_table(make_arrow_table(rows, SCHEMA), dataset_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
        dataset_dir / "benchmark.parquet",
    )
    return str(dataset_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    dataset_dir = write_corpus(tmp_path, [])
    docs = input_df = with_clashing_columns(make_df(spark, ROWS, SCHEMA))
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 8, 9, None],
        [1, 3, 4, 8, 9, None],
        *[[1, 4, 8, 9, None]] * 2,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = materialize(stage(spark, docs, dataset_dir), name)
        assert docs.dtypes == input_df.dtypes
        assert_rows(docs.select("doc_id"), [(doc_id,) for doc_id in expected_ids])
    assert_rows(
        docs.filter("doc_id = 4").select("text", "n_chars"), [(REDACTED, len(REDACTED))]
    )
    packed_df = corpus_pipeline.pack(spark, docs, dataset_dir)
    assert {chunk.doc_id for chunk in packed_df.collect()} == set(
        expected_ids_by_stage[-1]
    )


def test_packed_token_ids_decode_to_cleaned_documents(spark, tmp_path):
    chunks = (
        corpus_pipeline.run(spark, write_corpus(tmp_path, ROWS))
        .orderBy("start")
        .collect()
    )
    tokens_by_doc = {}
    for chunk in chunks:
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = {doc_id: TEXTS[doc_id] for doc_id in (1, 8, None)} | {
        4: REDACTED,
        9: random_text(8, 80),
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
