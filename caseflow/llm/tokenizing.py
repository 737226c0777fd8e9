"""Encode text to token ids using a ``tokenizer.json`` file, with a per-word cache.

In DataFrames, ids are packed into binary values of little-endian unsigned 32-bit integers, which avoids
per-element overhead in Spark. Unpack them with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import hashlib
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caseflow.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_lists,
    row_sums,
    to_binary,
    to_lists,
)

ID_TYPE = np.dtype("<u4")
# Each batch is matched against the whole word cache, so use larger batches to amortize that cost.
TOKENIZER_BATCH_BYTES = 6 * 1024**2

_WORD_CACHE_SIZE = 700_000
_WORDS_PER_CALL = 16_384
_WHITE_SPACE = [char.encode() for char in map(chr, range(0x3001)) if char.isspace()]
# Detects tokenizers that merge across whitespace or treat the start of a text specially.
_PROBE_TEXT = (
    "One of the lines.\nAnd in the next, e.g. a.com:  it's 12 345,\r\n\n\t(é)  end. \n"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def pre_tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and per-text offsets.

    A comma or period after a letter is also split off, to avoid caching punctuated variants of each word.
    """
    data, text_offsets = from_binary(texts)
    space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_space_suffix = np.zeros((256, 256), bool)
    for space in _WHITE_SPACE:
        is_space_suffix[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx] = ~is_space_suffix[
        data[np.maximum(space_idx - 2, 0)], data[space_idx - 1]
    ]
    punctuation_idx = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation_idx] = np.isin(
        data[punctuation_idx - 1], list(string.ascii_letters.encode())
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


class WordCache:
    """A bounded cache that memoizes an expensive function per distinct word."""

    def __init__(
        self,
        compute: Callable[[pa.BinaryArray], pa.Array],
        most_words: int = _WORD_CACHE_SIZE,
    ):
        self._compute = compute
        self._most_words = most_words
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)
        self._uses = np.zeros(0)

    def look_up(self, words: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
        """Return an array of results and, for each of ``words``, its index into that array."""
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        vocab = encoded.dictionary
        indices = encoded.indices.to_numpy()[n_cached:]
        miss_batches = (
            vocab.slice(start, _WORDS_PER_CALL)
            for start in range(n_cached, len(vocab), _WORDS_PER_CALL)
        )
        results = pa.concat_arrays([self._results, *map(self._compute, miss_batches)])
        counts = np.bincount(indices, minlength=len(vocab)).astype(float)
        # Decay old usage counts so the cache adapts when the corpus language changes.
        counts[:n_cached] += 0.98 * self._uses
        self._words, self._results, self._uses = vocab, results, counts
        if len(vocab) > self._most_words:
            top_idx = np.sort(
                np.argpartition(-counts, self._most_words)[: self._most_words]
            )
            self._words, self._results, self._uses = (
                vocab.take(top_idx),
                results.take(top_idx),
                counts[top_idx],
            )
        return results, indices


class Encoder:
    """Produces the same ids as running the tokenizers library on whole texts, without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        can_cache_words = (
            self._each(pre_tokenize(probe)[0])
            .flatten()
            .equals(self._each(probe).flatten())
        )
        self._memo = WordCache(self._each) if can_cache_words else None

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and per-text offsets."""
        encodings, indices, text_offsets = self._parts(texts)
        ids, segment_offsets = from_lists(encodings.take(indices))
        offsets = segment_offsets[text_offsets]
        return np.insert(
            ids.astype(ID_TYPE, copy=False), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        encodings, indices, text_offsets = self._parts(texts)
        return row_sums(encodings.value_lengths().to_numpy()[indices], text_offsets)

    def _parts(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        if self._memo is None:
            return self._each(texts), np.arange(len(texts)), np.arange(len(texts) + 1)
        words, text_offsets = pre_tokenize(texts)
        return *self._memo.look_up(words), text_offsets

    def _each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return to_lists(
            np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets
        )


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition (a few megabytes) read on the driver and broadcast to the executors."""

    version: str
    _definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Read and broadcast a ``tokenizer.json``. The ``version`` combines its file stem and content hash."""
        content = Path(path).read_bytes()
        version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, spark.sparkContext.broadcast(content.decode()))

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, whose word cache is reused across tasks."""
        return _get_encoder(self._definition.value)


@lru_cache(maxsize=4)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)
