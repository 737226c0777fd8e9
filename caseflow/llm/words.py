"""Split batches of texts into words and compute Rabin-Karp hashes of word n-grams.

A word is a maximal sequence of characters other than ASCII whitespace.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from caseflow.llm.arrays import lengths_to_offsets, row_and_element_indices

# Odd multipliers for two independent polynomial hashes modulo 2**64.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order: ``codes`` index ``vocabulary``, ``borders`` are per-text offsets."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.borders)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset in ``codes`` of every ``width``-word n-gram within a text."""
        text_indices, positions = row_and_element_indices(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_indices, self.borders[text_indices] + positions

    def hash_runs(
        self, starts: np.ndarray, widths: int | np.ndarray, base: int = BASE
    ) -> np.ndarray:
        """Compute the 64-bit hash of each n-gram, in constant time per n-gram regardless of width.

        An n-gram's polynomial is the difference of two prefix sums, divided by the power of ``base`` at its start.
        """
        n_words = len(self.codes)
        prefixes = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self._hashes * _powers(base, n_words), out=prefixes[1:])
        polynomials = (prefixes[starts + widths] - prefixes[starts]) * _powers(
            pow(base, -1, 2**64), n_words
        )[starts]
        return _mix_hashes(polynomials).view(np.int64)

    @cached_property
    def _hashes(self) -> np.ndarray:
        vocab = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.codes
        ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer, since a polynomial's low bits depend only on the low bits of its inputs."""
    for multiplier in (OTHER_BASE, BASE):
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(32))
