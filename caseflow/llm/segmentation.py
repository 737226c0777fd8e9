"""N-best SentencePiece encoding of whole texts, and decoding.

A segmentation's score is the sum of its piece scores. For a unigram model, the best segmentation is the standard
encoding. A BPE model's scores are merge ranks, so its best path may differ from the result of BPE merging.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices, and the forward
pass runs once per distinct word. The n best paths can diverge from the best path only in the n - 1 words with the
smallest margin between their top two paths, so the backward A* search covers only those words.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_lists,
    to_binary,
    to_lists,
)
from caseflow.llm.corpus import select_texts
from caseflow.llm.lattice import Lattices, Vocabulary
from caseflow.llm.tasks import Batches, even_slices, map_partitions, text_batches
from caseflow.llm.tokenizing import (
    ID_TYPE,
    TOKENIZER_BATCH_BYTES,
    WordCache,
    pre_tokenize,
)

N_BEST = 4

_WORDS_PER_BATCH = 400_000
_DECODED_BYTES = 4 * 1024**2


def encode(docs: DataFrame, model_path: str, n_best: int = N_BEST) -> DataFrame:
    """Return up to ``n_best`` top-scoring segmentations per row: ``doc_id``, ``rank``, ``score``, ``ids``.

    Ranks are zero-based, and tie-breaking depends only on the text. ``lossless`` indicates whether decoding the
    ids reproduced the text. Out-of-vocabulary characters and literal U+2581 use byte fallback. An empty text has
    a single, empty segmentation. The document id does not affect the result.
    """
    kernel = partial(
        _segment_batches, model=_broadcast_model(docs, model_path), n_best=n_best
    )
    return map_partitions(
        select_texts(docs),
        kernel,
        "doc_id long, rank int, score double, ids binary, lossless boolean",
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Null ids decode to null. Control pieces produce no output, and invalid UTF-8 is replaced with U+FFFD. An
    out-of-vocabulary id fails the job.
    """
    df = df.drop("text")
    kernel = partial(_decode_batches, model=_broadcast_model(df, model_path))
    decoded = map_partitions(df, kernel, f"{df.schema.toDDL()}, text binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


class Segmenter:
    """Encodes and decodes batches of texts."""

    def __init__(self, model: bytes):
        self._vocabulary = Vocabulary(model)
        self._memo = WordCache(
            lambda words: Lattices(self._vocabulary, words).best_paths()
        )

    def segment(self, batch: pa.RecordBatch, n_best: int) -> Batches:
        """Yield the output of ``encode`` for a batch with ``doc_id`` and ``text`` columns."""
        texts = batch["text"]
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            "",
            pc.utf8_replace_slice(texts, 0, 0, self._vocabulary.prefix),
        )
        words, offsets = pre_tokenize(prefixed)
        cached, indices = self._memo.look_up(words)
        for row_slice in even_slices(n_best * np.diff(offsets) + 1, _WORDS_PER_BATCH):
            word_slice = slice(offsets[row_slice.start], offsets[row_slice.stop])
            local_offsets = (
                offsets[row_slice.start : row_slice.stop + 1] - word_slice.start
            )
            rows, ranks, scores, paths = zip(
                *self._n_best(
                    words[word_slice],
                    cached.take(indices[word_slice]),
                    local_offsets,
                    n_best,
                )
            )
            ids = to_binary(
                np.concatenate(paths).astype(ID_TYPE),
                lengths_to_offsets([len(path) for path in paths]),
            )
            source_rows = batch[row_slice].take(list(rows))
            yield pa.record_batch(
                {
                    "doc_id": source_rows["doc_id"],
                    "rank": np.array(ranks, np.int32),
                    "score": np.array(scores),
                    "ids": ids,
                    "lossless": pc.equal(
                        self.spell(ids), source_rows["text"].cast(pa.binary())
                    ),
                }
            )

    def spell(self, sequences: pa.Array) -> pa.Array:
        """Decode each id sequence to bytes, stripping the leading space added during encoding."""
        ids, offsets = from_binary(sequences.fill_null(b""), ID_TYPE)
        piece_bytes, piece_offsets = from_binary(self._vocabulary.surfaces.take(ids))
        decoded = to_binary(piece_bytes, piece_offsets[offsets])
        prefix = self._vocabulary.prefix
        trimmed = pc.binary_replace_slice(decoded, 0, len(prefix), "")
        return pc.if_else(
            sequences.is_valid(),
            pc.if_else(pc.starts_with(decoded, prefix), trimmed, decoded),
            None,
        )

    def _n_best(
        self,
        words: pa.BinaryArray,
        best_paths: pa.StructArray,
        offsets: np.ndarray,
        n_best: int,
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        ids, id_offsets = from_lists(best_paths.field("ids"))
        scores = best_paths.field("score").to_numpy()
        margins = best_paths.field("margin").to_numpy()
        text_ranges = list(pairwise(offsets.tolist()))
        candidates = [
            first + np.sort(margins[first:stop].argsort(kind="stable")[: n_best - 1])
            for first, stop in text_ranges
        ]
        candidate_words = to_lists(
            words.take(np.concatenate(candidates)),
            lengths_to_offsets([len(indices) for indices in candidates]),
        )
        lattices = Lattices(self._vocabulary, pc.binary_join(candidate_words, b""))
        word_sizes = pc.binary_length(words).to_numpy()
        for row, ((first, stop), word_indices) in enumerate(
            zip(text_ranges, candidates)
        ):
            fixed_ranges = zip(
                [first, *(word_indices + 1).tolist()], [*word_indices.tolist(), stop]
            )
            fixed_segments = [
                ids[id_offsets[start] : id_offsets[end]] for start, end in fixed_ranges
            ]
            word_ends = word_sizes[word_indices].cumsum()
            best_score = scores[first:stop].sum()
            for rank, (score_gap, path) in enumerate(
                islice(lattices.paths(row), n_best)
            ):
                path = np.array(path, np.int32)
                split_points = [
                    0,
                    *self._vocabulary.sizes[path]
                    .cumsum()
                    .searchsorted(word_ends, side="right")
                    .tolist(),
                ]
                segments = [fixed_segments[0]]
                for (start, end), fixed_segment in zip(
                    pairwise(split_points), fixed_segments[1:]
                ):
                    segments += [path[start:end], fixed_segment]
                yield row, rank, best_score - score_gap, np.concatenate(segments)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


@lru_cache(maxsize=2)
def _get_segmenter(model: bytes) -> Segmenter:
    return Segmenter(model)


def _segment_batches(batches: Batches, model: Broadcast, n_best: int) -> Batches:
    for batch in text_batches(batches, TOKENIZER_BATCH_BYTES):
        yield from _get_segmenter(model.value).segment(batch, n_best)


def _decode_batches(batches: Batches, model: Broadcast) -> Batches:
    for batch in batches:
        for row_slice in even_slices(
            pc.binary_length(batch["ids"]).fill_null(0).to_numpy() + 1, _DECODED_BYTES
        ):
            yield batch[row_slice].append_column(
                "text", _get_segmenter(model.value).spell(batch["ids"][row_slice])
            )
