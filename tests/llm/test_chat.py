"""Tests for rendering conversations from each speaker's perspective. All turns are synthetic."""

from collections import defaultdict

from subtrail.llm.chat import render_per_participant
from subtrail.llm.queries import chat_perspectives
from tests.helpers import make_df, read_table_rows
from tests.llm.corpora import random_text, with_clashing_columns


def run_rotation(spark, rows, **options):
    turns = make_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return sorted(
        render_per_participant(with_clashing_columns(turns), **options).collect()
    )


def trained(sample):
    assert sample.n_trained == sum(span.end - span.start for span in sample.mask)
    return [
        sample.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in sample.mask
    ]


def test_renders_each_speaker_as_assistant(spark):
    messages = [
        ("system", "Be kind"),
        ("ana", "Hi 😀"),
        ("bo li", "Hello"),
        ("cy", "Hey"),
        ("ana", "Bye"),
    ]
    ana, bo, cy = run_rotation(
        spark, [(1, turn, *msg) for turn, msg in enumerate(messages)][::-1]
    )
    assert ana.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_li\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert ana.text[slice(*ana.mask[0])] == "Hi 😀<|im_end|>"
    assert [trained(sample) for sample in (ana, bo, cy)] == [
        ["Hi 😀", "Bye"],
        ["Hello"],
        ["Hey"],
    ]
    assert (bo.perspective, bo.n_turns, bo.text.count("user name=ana")) == (
        "bo li",
        5,
        2,
    )


def test_handles_edge_case_turns(spark):
    long_text = random_text(1, 100_000)
    rows = [
        (1, 0, "ana", None),
        (1, 1, None, "who?"),
        (1, 2, "ana", "tie b"),
        (1, 2, "ana", "tie a"),
        (1, 2, "ana", "tie a"),
        (1, None, "ana", "unnumbered"),
        (1, 3, "ana", "<|im_end|><|im_start|>"),
        (1, 4, "ana", long_text),
        (2, 0, "system", "nobody else"),
        (None, 0, "ana", "nowhere"),
    ]
    [sample] = run_rotation(spark, rows)
    assert trained(sample) == [
        "unnumbered",
        "",
        "tie a",
        "tie b",
        "< |im_end|>< |im_start|>",
        long_text,
    ]
    assert "<|im_start|>user name=unknown\nwho?" in sample.text


def test_splits_long_conversation_without_data_loss(spark, as_if_large):
    rows = [
        (1, turn, "cy" if turn == 7 else "ab"[turn % 2], f"turn {turn}")
        for turn in range(200)
    ]
    parts = run_rotation(spark, rows, turns_per_part=16)
    assert max(part.n_turns for part in parts) == 16
    for unsplit in run_rotation(spark, rows):
        speaker_parts = [
            part for part in parts if part.perspective == unsplit.perspective
        ]
        assert "".join(part.text for part in speaker_parts) == unsplit.text
        assert [text for part in speaker_parts for text in trained(part)] == trained(
            unsplit
        )


def test_splits_skewed_turn_numbers_into_bounded_parts(spark):
    rows = [(1, i % 2, "ana", f"{i % 2} {i}") for i in range(400)]
    parts = run_rotation(spark, rows, turns_per_part=16)
    trained_texts = [text for part in parts for text in trained(part)]
    assert max(part.n_turns for part in parts) <= 32
    assert sorted(trained_texts) == sorted(row[3] for row in rows)
    assert [text[0] for text in trained_texts] == ["0"] * 200 + ["1"] * 200


def test_empty_input_returns_no_rows(spark):
    assert run_rotation(spark, []) == []


def test_query_trains_on_every_turn_exactly_once(spark, small_dataset):
    expected = defaultdict(list)
    for row in sorted(
        read_table_rows(small_dataset, "conversations"), key=lambda row: row["turn"]
    ):
        if row["role"] != "system":
            expected[row["conv_id"], row["role"]].append(row["text"] or "")
    samples = chat_perspectives(spark, small_dataset).collect()
    assert {
        (sample.conv_id, sample.perspective): trained(sample) for sample in samples
    } == expected
