"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import itertools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from subtrail.llm import arrays
from subtrail.llm.arrays import Texts

# Limits for the per-worker token id cache: number of words, and bytes per word.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 40

# The tokenizer is fastest on texts of about this many words.
_WORDS_PER_TEXT = 64

_CHUNK_BYTES = 8 << 20

# UTF-8 lead bytes that can never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.zeros(256, bool)
_IS_VISIBLE_LEAD_BYTE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = (
    True
)


class Encoder:
    """Encodes texts without special tokens. Broadcast it so each worker initializes it only once.

    Byte-level BPE never merges across the space before a word, so texts are encoded word by word
    and each distinct word is encoded only once. Other tokenizers fall back to encoding whole texts.
    Both paths produce the same token ids.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = _splits_before_words(json.loads(tokenizer_json))
        self._tokenizer: Tokenizer | None = None
        self._token_bytes = np.zeros(0, np.int64)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts. Texts must be valid UTF-8."""
        if self._tokenizer is None:
            self._load()
        encode = self._encode_by_word if self._by_word else self._encode_whole
        ids, counts = zip(*map(encode, texts.portions(_CHUNK_BYTES)))
        return np.concatenate(ids), np.concatenate(counts)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids_of(self, texts: Texts) -> Iterator[list[int]]:
        for text in arrays.to_binary(*texts).to_pylist():
            [encoded] = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            yield encoded.ids

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        ids = list(self._ids_of(texts))
        return _flatten(ids), np.array([len(sequence) for sequence in ids])

    def _encode_by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = _word_starts(texts.data)
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.to_binary(texts.data, word_offsets).dictionary_encode()
        packed = Texts.of(self._packed_ids(words.dictionary).take(words.indices))
        text_offsets = packed.offsets[np.searchsorted(word_offsets, texts.offsets)]
        return packed.data.view("<u4"), np.diff(text_offsets) // 4

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        cached_ids = map(self._remembered.get, words.to_numpy(zero_copy_only=False))
        packed = pa.array(list(cached_ids), pa.binary())
        new_words = words.filter(packed.is_null())
        new_ids = self._encode_words(Texts.of(new_words))
        cacheable = np.flatnonzero(
            Texts.of(new_words).lengths <= _MAX_CACHED_WORD_BYTES
        )
        to_cache = cacheable[: _MAX_CACHED_WORDS - len(self._remembered)]
        self._remembered |= zip(
            new_words.take(to_cache).to_pylist(), new_ids.take(to_cache).to_pylist()
        )
        return pc.replace_with_mask(packed, packed.is_null(), new_ids)

    def _encode_words(self, words: Texts) -> pa.Array:
        """Encode words in batches, then split the ids per word using token byte lengths."""
        joins_previous = _word_starts(words.data)[words.offsets]
        joins_previous[:-1] &= words.lengths > 1
        joins_previous[::_WORDS_PER_TEXT] = False
        ids = _flatten(self._ids_of(Texts(words.data, words.offsets[~joins_previous])))
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_binary(ids, np.searchsorted(token_offsets, words.offsets))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a visible character, which always start a new token."""
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    starts[spaces] = _IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]
    return starts


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("unk_token", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _flatten(ids: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(itertools.chain.from_iterable(ids), "<u4")
