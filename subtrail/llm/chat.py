"""Render multi-party conversations once from the perspective of each participant.

The selected participant becomes the assistant, and all others become named users:

    <|im_start|>user name=ana
    Hello<|im_end|>
    <|im_start|>assistant
    Hi, Ana<|im_end|>
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    lit,
    pmod,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from subtrail.llm.columns import let, prefix_scan, text_or_empty
from subtrail.operators.joins import SizedLookup, lookup_join, salted_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


def render_per_participant(
    turns: DataFrame, *, turns_per_part: int = 1024
) -> DataFrame:
    """Render every conversation per participant, with a loss mask over that participant's turns.

    ``turns`` has ``conv_id``, an integer ``turn``, the speaker in ``role``, and ``text``. Every
    role except ``system`` is a participant. Returns ``conv_id``, ``perspective``, ``part``,
    ``piece``, ``n_turns``, the rendered ``text``, ``mask`` and ``n_trained``. The mask lists the
    spans to train on as half-open code point ranges: the assistant's texts and their end tokens.
    ``n_trained`` is their total length.

    Long conversations are chunked so that no task collects an unbounded number of turns. ``part``
    is the turn number divided by ``turns_per_part``. If duplicate turn numbers make a part more
    than twice that size, it is split further by turn number and hash; otherwise ``piece`` is 0.
    Ordering the rows by part and piece reconstructs the conversation.

    Null text is treated as empty. Texts are never truncated, but special tokens inside them are
    escaped with a space. A turn with a null role is attributed to the user ``unknown``, who gets no
    perspective. Null turn numbers default to -1. Within a row, ties on turn number are ordered by
    role and text, and identical turns are deduplicated. Turns with a null ``conv_id`` are dropped.
    Conversations with no participants, and empty input, produce no rows. Other columns are
    ignored.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(-1))
    normalized_turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        call_function("div", turn_number, lit(turns_per_part)).alias("part"),
        turn_number.alias("turn"),
        col("role").cast("string").alias("role"),
        _escape_special_tokens(text_or_empty()).alias("text"),
    )
    sorted_turns = sort_array(collect_set(struct("turn", "role", "text"))).alias(
        "turns"
    )
    parts = (
        _with_chunk_index(normalized_turns, turns_per_part)
        .groupBy("conv_id", "part", "piece")
        .agg(sorted_turns)
    )
    participants = (
        normalized_turns.groupBy("conv_id", col("role").alias("perspective"))
        .agg(count("*").alias("own_turns"))
        .filter(col("perspective") != SYSTEM)
    )
    salt_key = struct("part", "piece")
    perspectives = salted_join(
        parts, participants, ["conv_id"], spread=salt_key, size="own_turns"
    )
    rendered = transform("turns", lambda turn: _render_turn(turn, col("perspective")))
    return perspectives.select(
        "conv_id",
        "perspective",
        "part",
        "piece",
        size("turns").alias("n_turns"),
        inline(array(let(rendered, _concat_turns))),
    )


def _with_chunk_index(turns: DataFrame, part_size: int) -> DataFrame:
    counts = turns.groupBy("conv_id", "part").count()
    oversized_parts = SizedLookup.store(
        counts.filter(col("count") > 2 * part_size), "swollen-parts"
    )
    content_hash = xxhash64("role", "text")
    chunks_per_turn = ceil(col("count") / part_size)
    chunk_index = col("turn") % part_size * chunks_per_turn + pmod(
        content_hash, chunks_per_turn
    )
    joined = lookup_join(
        turns, oversized_parts, ["conv_id", "part"], "left", spread=content_hash
    )
    return joined.withColumn("piece", zeroifnull(chunk_index))


def _escape_special_tokens(text: Column) -> Column:
    for token in (TURN_START, TURN_END):
        text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
    return text


def _render_turn(turn: Column, perspective: Column) -> Column:
    """Render a turn's ``text`` and count the ``trained`` characters before its final newline."""
    name = regexp_replace(
        _escape_special_tokens(coalesce(turn.role, lit(UNKNOWN_SPEAKER))),
        r"(?U)\s",
        "_",
    )
    is_assistant = turn.role.eqNullSafe(perspective)
    header = (
        when(is_assistant, "assistant")
        .when(turn.role == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), name))
    )
    text = concat(lit(TURN_START), header, lit("\n"), turn.text, lit(f"{TURN_END}\n"))
    trained_length = when(is_assistant, F.length(turn.text) + len(TURN_END)).otherwise(
        0
    )
    return struct(text.alias("text"), trained_length.cast("long").alias("trained"))


def _concat_turns(rendered: Column) -> Column:
    end_offsets = prefix_scan(
        transform(rendered.text, lambda text: F.length(text).cast("long")), operator.add
    )
    spans = zip_with(
        rendered.trained,
        end_offsets,
        lambda length, end: struct(
            (end - 1 - length).alias("start"), (end - 1).alias("end")
        ),
    )
    return struct(
        array_join(rendered.text, "").alias("text"),
        F.filter(spans, lambda span: span.start < span.end).alias("mask"),
        aggregate(rendered.trained, lit(0).cast("long"), lambda a, b: a + b).alias(
            "n_trained"
        ),
    )
