"""Tests that packing preserves token IDs and produces full sequences and load-balanced steps."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from subtrail.llm.arrays import Texts
from subtrail.llm.packing import pack_documents
from subtrail.llm.queries import default_tokenizer, tiered_packing
from subtrail.llm.tokens import Encoder
from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpora import documents, random_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "'s",
    "'",
    "a",
    "é",
    "漢",
    "1",
    "!",
    "<|endoftext|>",
]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return list(groups.values())


def total_token_count(chunks):
    return sum(chunk.length for chunk in chunks)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(reference.to_str()), reference


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    token_ids, counts = encoder.encode(Texts.of(pa.array(texts)))
    actual = [
        doc_tokens.tolist()
        for doc_tokens in np.split(token_ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, random_text(3, 30_000)),
        (4, "twice"),
        (4, "twice"),
    ]
    chunks = pack_documents(
        documents(spark, rows), default_tokenizer(), end_id=1
    ).collect()
    actual = [
        (chunk.doc_id, chunk.doc_tokens, chunk.start + pos, int(token))
        for chunk in chunks
        for pos, token in enumerate(np.frombuffer(chunk.ids, "<u4"))
    ]
    encoded = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    expected = [
        (doc_id, len(token_ids), *pair)
        for doc_id, token_ids in encoded
        for pair in enumerate(token_ids)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "lengths", [(3, 10, 30, 100, 200, 400, 900), (400,), (1,), (5, 5, 5, 150)]
)
def test_sequences_and_steps_are_full_and_balanced(spark, lengths):
    rng = random.Random(1)
    rows = [(n, random_text(n, rng.choice(lengths))) for n in range(1500)]
    docs = documents(spark, rows)
    chunks = pack_documents(docs, default_tokenizer(), end_id=1, ranks=4).collect()
    sequences = group_rows(
        sorted(chunks, key=lambda chunk: chunk.offset), "sequence_id"
    )
    for seq in sequences:
        assert [chunk.offset for chunk in seq] == [
            total_token_count(seq[:n]) for n in range(len(seq))
        ]
        assert len({(chunk.context, chunk.step_id, chunk.rank) for chunk in seq}) == 1
        assert total_token_count(seq) <= seq[0].context
    assert sum(total_token_count(seq) < seq[0].context for seq in sequences) <= 1

    *full_steps, _ = group_rows(
        sorted(chunks, key=lambda chunk: chunk.step_id), "step_id"
    )
    busy_time = total_time = 0
    for step in full_steps:
        assert len({chunk.context for chunk in step}) == 1
        assert [
            total_token_count(rank_chunks) for rank_chunks in group_rows(step, "rank")
        ] == [2048] * 4
        costs = [
            sum(chunk.length**2 for chunk in rank_chunks)
            for rank_chunks in group_rows(step, "rank")
        ]
        busy_time = busy_time + sum(costs)
        total_time = total_time + 4 * max(costs)
    assert busy_time >= 0.95 * total_time


def test_short_documents_fill_long_contexts_before_short_tier(spark):
    rows = [(n, random_text(n, 400 if n < 8 else 20)) for n in range(600)]
    chunks = pack_documents(
        documents(spark, rows), default_tokenizer(), end_id=1
    ).collect()
    assert {(c.context, c.length == c.doc_tokens) for c in chunks if c.doc_id < 8} == {
        (2048, True)
    }
    assert {chunk.context for chunk in chunks if chunk.doc_id >= 8} == {256, 2048}


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = documents(spark, [(n, random_text(n % 7, 50)) for n in range(300)])
    single_partition_df, multi_partition_df = (
        pack_documents(
            docs.repartition(num_partitions),
            default_tokenizer(),
            end_id=1,
            block_bytes=30_000,
        )
        for num_partitions in (1, 5)
    )
    assert sorted(collect_rows(single_partition_df)) == sorted(
        collect_rows(multi_partition_df)
    )


def test_empty_table_and_invalid_context_lengths(spark):
    assert (
        pack_documents(documents(spark, []), default_tokenizer(), end_id=1).collect()
        == []
    )
    with pytest.raises(ValueError, match="divide"):
        pack_documents(
            documents(spark, []), default_tokenizer(), end_id=1, contexts=(300, 2048)
        )


def test_query_token_counts_and_checksums_match_tokenizer(
    spark, small_dataset, tokenizer
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(small_dataset, "documents")
    }
    chunks = tiered_packing(spark, small_dataset).collect()
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    for doc_chunks in group_rows(chunks, "doc_id"):
        token_ids = np.array(
            encode_with_eos(tokenizer, texts[doc_chunks[0].doc_id]), "<u4"
        )
        assert (
            total_token_count(doc_chunks) == doc_chunks[0].doc_tokens == len(token_ids)
        )
        assert all(
            c.ids_crc32 == zlib.crc32(token_ids[c.start : c.start + c.length])
            for c in doc_chunks
        )
