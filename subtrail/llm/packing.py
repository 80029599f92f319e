"""Hierarchical packing of documents into training sequences of several lengths.

Attention cost is quadratic in the context length, so short documents are packed into short
sequences. The scheme follows Yao et al., "Hierarchical Balance Packing" (2025). Each block of the
corpus is packed independently, so texts are shuffled once and token ids are never shuffled.
"""

import bisect
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from subtrail.llm import arrays, columns, tasks
from subtrail.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from subtrail.llm.tokens import Encoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long, context long, step_id long, rank long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    contexts: Sequence[int] = (256, 1024, 2048),
    ranks: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents, split them into pieces, and pack those into sequences and training steps.

    Each document is encoded with the tokenizer file, which is only needed on the driver, and
    terminated with ``end_id``. Returns one row per piece: ``doc_id``, ``start`` and ``length``
    within the document's ``doc_tokens``, the ``ids`` as little-endian 32-bit integers, and its
    ``offset`` in sequence ``sequence_id``. A sequence has its tier's ``context`` length and is
    assigned to one ``rank`` in step ``step_id``. A step contains sequences from a single tier, and
    gives each of the ``ranks`` as many tokens as the longest context and roughly equal attention
    cost. Only the last step of a block may be incomplete, and only its last sequence needs padding.

    A null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Long
    texts span multiple sequences. Every row is packed, including duplicates and rows with a null
    id. Ties between pieces of equal length are broken deterministically, so the result does not
    depend on the input partitioning. Empty input returns no rows, and other columns are ignored.
    """
    contexts = sorted(set(contexts))
    if (
        ranks < 1
        or not contexts
        or any(size < 1 or contexts[-1] % size for size in contexts)
    ):
        raise ValueError(
            "ranks must be positive, and every context must divide the longest"
        )
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = tasks.share(docs.sparkSession, Encoder(file.read()))

    def pack_block(block: Block) -> pa.Table:
        ids, counts = encoder.value.encode(block.texts)
        ids = np.insert(ids, np.cumsum(counts), end_id)
        counts = counts + 1
        placements = np.array(list(_place_pieces(counts.tolist(), contexts, ranks)))
        length, row, start, sequence, offset, context, step, rank = placements.T
        token_indices = arrays.ranges(
            arrays.lengths_to_offsets(counts)[row] + start, length
        )
        return pa.table(
            {
                "doc_id": block.doc_ids.take(row),
                "start": start,
                "length": length,
                "ids": arrays.to_binary(
                    ids[token_indices], arrays.lengths_to_offsets(length)
                ),
                "doc_tokens": counts[row],
                "sequence_id": block.number << 32 | sequence,
                "offset": offset,
                "context": context,
                "step_id": block.number << 32 | step,
                "rank": rank,
            }
        )

    sanitized = docs.select(
        "doc_id", make_valid_utf8(columns.text_or_empty()).alias("text")
    )
    return BlockedCorpus(sanitized, block_bytes).map(pack_block, _PIECE_SCHEMA)


class _Piece(NamedTuple):
    length: int
    row: int
    start: int


def _place_pieces(
    counts: list[int], contexts: list[int], ranks: int
) -> Iterator[tuple[int, ...]]:
    """Yield each piece with its assigned sequence, offset, context length, step and rank."""
    max_context = contexts[-1]
    pending = sorted(
        _Piece(min(max_context, count - start), row, start)
        for row, count in enumerate(counts)
        for start in range(0, count, max_context)
    )
    sequence = step = 0
    for lower_bound, context in reversed(list(zip([0, *contexts], contexts))):
        batch_size = ranks * max_context // context
        packed = sorted(
            _pack_tier(pending, lower_bound, context, batch_size),
            key=_sequence_cost,
            reverse=True,
        )
        for batch_start in range(0, len(packed), batch_size):
            for rank, pieces in _balance_across_ranks(
                packed[batch_start : batch_start + batch_size], ranks
            ):
                offset = 0
                for piece in pieces:
                    yield *piece, sequence, offset, context, step, rank
                    offset += piece.length
                sequence += 1
            step += 1


def _pack_tier(
    pending: list[_Piece], lower_bound: int, context: int, batch_size: int
) -> list[list[_Piece]]:
    """Pack pieces longer than ``lower_bound``, then fill the gaps from the rest of ``pending``."""
    sequences: list[list[_Piece]] = []
    gaps: list[tuple[int, int]] = []

    def open_sequence() -> tuple[int, int]:
        sequences.append([])
        return context, len(sequences) - 1

    # Best-fit decreasing: put this tier's pieces, longest first, in the smallest gap that fits.
    while pending and pending[-1].length > lower_bound:
        piece = pending.pop()
        best_fit = bisect.bisect_left(gaps, (piece.length,))
        gap, seq_index = gaps.pop(best_fit) if best_fit < len(gaps) else open_sequence()
        sequences[seq_index].append(piece)
        bisect.insort(gaps, (gap - piece.length, seq_index))
    target_count = math.ceil(len(sequences) / batch_size) * batch_size
    gaps += [open_sequence() for _ in range(target_count - len(sequences))]

    # If pieces from shorter tiers cannot fill all gaps, redistribute the least full sequences
    # and open one more for the remainder.
    total_tokens = sum(context - gap for gap, _ in gaps) + sum(
        piece.length for piece in pending
    )
    if to_repack := gaps[total_tokens // context :]:
        pending += [
            piece for _, seq_index in to_repack for piece in sequences[seq_index]
        ]
        pending.sort()
        gaps[total_tokens // context :] = [open_sequence()]

    for gap, seq_index in gaps:
        while gap and pending:
            sequences[seq_index].append(_take_best_fit(pending, gap))
            gap -= sequences[seq_index][-1].length
    return [sequences[seq_index] for _, seq_index in gaps if sequences[seq_index]]


def _take_best_fit(pending: list[_Piece], gap: int) -> _Piece:
    """Pop the longest piece that fits in ``gap``; if none fits, split a prefix off the shortest."""
    num_fitting = bisect.bisect_left(pending, (gap + 1,))
    if num_fitting:
        return pending.pop(num_fitting - 1)
    length, row, start = pending[0]
    pending[0] = _Piece(length - gap, row, start + gap)
    return _Piece(gap, row, start)


def _sequence_cost(pieces: list[_Piece]) -> tuple[int, int]:
    """Return a sequence's token count and attention cost. Tokens attend only within their piece."""
    return sum(piece.length for piece in pieces), sum(
        piece.length**2 for piece in pieces
    )


def _balance_across_ranks(
    sequences: list[list[_Piece]], ranks: int
) -> Iterator[tuple[int, list[_Piece]]]:
    """Assign sequences, presorted by descending cost, in rounds, least loaded rank first."""
    loads = [0] * ranks
    for start in range(0, len(sequences), ranks):
        for rank, pieces in zip(
            sorted(range(ranks), key=loads.__getitem__), sequences[start:]
        ):
            loads[rank] += _sequence_cost(pieces)[1]
            yield rank, pieces
