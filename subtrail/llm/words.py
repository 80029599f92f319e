"""Word tokenization and shingle hashing for a batch of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from subtrail.llm import arrays
from subtrail.llm.arrays import Texts


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        data = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
        in_word = _is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        word_bytes = self.data[_is_word_byte(self.data)]
        return arrays.to_binary(
            word_bytes, arrays.lengths_to_offsets(self.ends - self.starts)
        )

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, truncated at the end of a text."""
        hashes = arrays.hash_spans(self.data, self.starts, self.ends - self.starts)
        last_word_indices = self.offsets[1:][self.counts > 0] - 1
        shingles = hashes
        for _ in range(size - 1):
            suffix_hashes = np.roll(shingles, -1)
            suffix_hashes[last_word_indices] = 0
            shingles = suffix_hashes * arrays.GOLDEN_RATIO_64 + hashes
        return arrays.mix64(shingles)


def _is_word_byte(lowercased: np.ndarray) -> np.ndarray:
    return (
        (lowercased >= 0x80)
        | (lowercased - ord("a") < 26)
        | (lowercased - ord("0") < 10)
    )
