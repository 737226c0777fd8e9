"""SentencePiece segmentation lattices over byte strings, with Viterbi and n-best decoding.

Nodes are byte boundaries, and each edge is a piece. The forward Viterbi pass is vectorized across strings.
It computes the best path score for every node, which is an exact heuristic for a backward search from the
final node: A* then finds the complete paths in score order without expanding any others.
"""

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from caseflow.llm.arrays import (
    from_binary,
    row_and_element_indices,
    run_offsets,
    to_lists,
)
from caseflow.llm.tokenizing import pre_tokenize

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_NORMALISATION_PROBE = "A  ﬁ é\n"


class Vocabulary:
    """The pieces of a SentencePiece model, stored as their surface bytes.

    The model must use identity normalization, enable byte fallback, and have no piece that crosses a word
    boundary. Raises ``ValueError`` otherwise.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(len(processor))
        surfaces = [_surface(processor, piece_id) for piece_id in ids]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_pieces = {
            surfaces[piece_id]: piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        self.surfaces = pa.array(surfaces)
        self.sizes = np.array([len(surface) for surface in surfaces])
        self.scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        normalized = processor.normalize(_NORMALISATION_PROBE).replace(_SPACE_MARK, " ")
        self.prefix = " " if normalized.startswith(" ") else ""
        if (
            normalized != self.prefix + _NORMALISATION_PROBE
            or processor.unk_id() in self.byte_ids
            or len(pre_tokenize(pa.array(list(normal_pieces)))[0]) != len(normal_pieces)
        ):
            raise ValueError(
                "The model must not normalise, must have byte pieces, and must split at white space."
            )
        self._trie_keys, self._trie_pieces = _build_trie(normal_pieces)

    def matches(
        self, data: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every matching piece. A match at byte i cannot extend past ``stops[i]``."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        found = [(starts[:0], starts[:0])]
        for depth in count():
            if not len(starts):
                return tuple(map(np.concatenate, zip(*found)))
            keys = states << 8 | data[starts + depth]
            states = np.minimum(
                self._trie_keys.searchsorted(keys), len(self._trie_keys) - 1
            )
            is_prefix = self._trie_keys[states] == keys
            is_piece = is_prefix & (self._trie_pieces[states] >= 0)
            found.append((starts[is_piece], self._trie_pieces[states[is_piece]]))
            can_extend = is_prefix & (starts + depth + 1 < stops[starts])
            starts = starts[can_extend]
            states = states[can_extend]


class Lattices:
    """Segmentation lattices for a batch of strings, scored by the forward Viterbi pass.

    Each edge stores its ``regret``: the best score at its target node minus the best score via that edge. A* ranks
    partial paths by their total regret, and every edge on a best path has a regret of exactly zero.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.BinaryArray):
        data, offsets = from_binary(strings)
        row_indices, positions = row_and_element_indices(np.diff(offsets))
        starts, ids = vocabulary.matches(data, offsets[1:][row_indices])
        fallback_starts = _bytes_without_piece(data, starts, vocabulary.sizes[ids])
        starts = np.append(starts, fallback_starts)
        ids = np.append(ids, vocabulary.byte_ids[data[fallback_starts]])
        end_positions = positions[starts] + vocabulary.sizes[ids]
        order = np.argsort(end_positions * len(data) + starts)
        starts = starts[order]
        end_positions = end_positions[order]
        self._ids = ids[order]
        self._sources = starts + row_indices[starts]
        targets = self._sources + vocabulary.sizes[self._ids]
        self._firsts, self._lasts = (
            bounds + np.arange(len(strings)) for bounds in (offsets[:-1], offsets[1:])
        )

        self._best = np.full(len(data) + len(strings), -np.inf)
        self._best[self._firsts] = 0
        path_scores = vocabulary.scores[self._ids]
        for start, stop in pairwise(run_offsets(end_positions).tolist()):
            path_scores[start:stop] += self._best[self._sources[start:stop]]
            np.maximum.at(self._best, targets[start:stop], path_scores[start:stop])
        self._regrets = self._best[targets] - path_scores
        # A node's incoming edges are contiguous. The start node of a string has none.
        edge_offsets = run_offsets(targets)
        self._arrivals = np.zeros((2, len(self._best)), np.int64)
        self._arrivals[:, targets[edge_offsets[:-1]]] = (
            edge_offsets[:-1],
            edge_offsets[1:],
        )
        self._targets = targets

    def best_paths(self) -> pa.StructArray:
        """Return the ``ids`` and ``score`` of each string's best path, and its ``margin`` over the second best."""
        optimal_edges = np.flatnonzero(self._regrets == 0)
        optimal_edges = optimal_edges[run_offsets(self._targets[optimal_edges])[:-1]]
        backpointers = np.full(len(self._best), -1)
        backpointers[self._targets[optimal_edges]] = optimal_edges
        on_path = np.zeros(len(self._best), bool)
        nodes = self._lasts
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self._sources[backpointers[nodes]]
        is_alternative = on_path[self._targets]
        is_alternative[optimal_edges] = False
        margins = np.full(len(self._lasts), np.inf)
        np.minimum.at(
            margins,
            self._lasts.searchsorted(self._targets[is_alternative]),
            self._regrets[is_alternative],
        )
        nodes = np.flatnonzero(on_path)
        offsets = np.append(nodes.searchsorted(self._firsts), len(nodes))
        ids = to_lists(self._ids[backpointers[nodes]].astype(np.int32), offsets)
        return pa.StructArray.from_arrays(
            [ids, self._best[self._lasts], margins], ["ids", "score", "margin"]
        )

    def paths(self, string_index: int) -> Iterator[tuple[float, list[int]]]:
        """Yield every path for one string, best first, as (score gap to the best path, piece ids)."""
        sources, ids, regrets, edge_starts, edge_stops = self._as_plain_numbers
        # Prefer the hypothesis closest to the start node, so that ties don't degrade into breadth-first search.
        heap = [(0.0, int(self._lasts[string_index]), 0, None)]
        counter = count(1)
        while heap:
            regret, node, _, suffix = heapq.heappop(heap)
            for edge in range(edge_starts[node], edge_stops[node]):
                heapq.heappush(
                    heap,
                    (
                        regret + regrets[edge],
                        sources[edge],
                        next(counter),
                        (ids[edge], suffix),
                    ),
                )
            if edge_starts[node] == edge_stops[node]:
                path = []
                while suffix:
                    piece_id, suffix = suffix
                    path.append(piece_id)
                yield regret, path

    @cached_property
    def _as_plain_numbers(self) -> list[memoryview]:
        return [
            memoryview(array)
            for array in (self._sources, self._ids, self._regrets, *self._arrivals)
        ]


def _surface(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if processor.is_unknown(piece_id):
        return _UNKNOWN_SURFACE.encode()
    return (
        b""
        if processor.is_control(piece_id)
        else piece.replace(_SPACE_MARK, " ").encode()
    )


def _build_trie(piece_to_id: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build a level-order trie as two arrays: sorted (parent state, last byte) keys, and piece ids (-1 if none)."""
    prefixes = {piece[:stop] for piece in piece_to_id for stop in range(len(piece) + 1)}
    states = {
        prefix: state
        for state, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
    }
    keys = [
        states[prefix[:-1]] << 8 | prefix[-1] if prefix else -1 for prefix in states
    ]
    return np.array(keys), np.array([piece_to_id.get(prefix, -1) for prefix in states])


def _bytes_without_piece(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the offsets that need byte fallback because their character has no single-character piece."""
    char_indices = np.cumsum(data & 0xC0 != 0x80)
    has_piece = np.zeros(len(data) + 1, bool)
    has_piece[
        char_indices[starts[char_indices[starts] == char_indices[starts + sizes - 1]]]
    ] = True
    return np.flatnonzero(~has_piece[char_indices])
