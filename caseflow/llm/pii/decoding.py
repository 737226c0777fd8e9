"""Sequence tagging for texts of any length, using overlapping sliding windows.

Each character is scored by the window that gives it the most context. The CRF then decodes the scores of the
whole text as one sequence, so windows cannot produce conflicting tags and a span may cross any number of them.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from caseflow.llm.arrays import lengths_to_offsets, run_offsets
from caseflow.llm.pii.network import N_TAGS, OUTSIDE, Network, viterbi_decode
from caseflow.llm.pii.patterns import KINDS, Span

# Each window scores STRIDE characters, with MARGIN characters of context on each side.
STRIDE, MARGIN = 256, 24

# Avoid a power of two, which would map all rows of a time step's arrays to the same CPU cache sets.
_WINDOWS_PER_PASS = 960


def tag_texts(network: Network, texts: Sequence[bytes]) -> Iterator[list[Span]]:
    """Yield the predicted spans for each symbol-encoded text."""
    windows = [_split_windows(text) for text in texts]
    emission_margins = _emission_margins(network, np.concatenate(windows))
    max_step_score, min_span_cost = _transition_bounds(network.transitions)
    # In most texts no character can score higher with a PII tag, so their windows need not be reassembled.
    is_all_outside = emission_margins.max(axis=(0, 1)) + max_step_score < min(
        0, min_span_cost
    )
    for text, (start, stop) in zip(
        texts,
        pairwise(
            lengths_to_offsets([len(text_windows) for text_windows in windows]).tolist()
        ),
    ):
        if is_all_outside[start:stop].all():
            yield []
        else:
            text_margins = (
                emission_margins[:, :, start:stop]
                .transpose(1, 2, 0)
                .reshape(N_TAGS - 1, -1)
            )
            yield list(decode(text_margins[:, : len(text)], network.transitions))


def decode(emission_margins: np.ndarray, transitions: np.ndarray) -> Iterator[Span]:
    """Yield the spans on the Viterbi path, given emission scores relative to ``OUTSIDE``, shaped (kind, character).

    A run of tagged characters can be on that path only if it scores at least as high as it would untagged. Prefix
    sums of an upper bound on that gain prune nearly all characters, and Viterbi runs on the remaining segments.
    """
    max_step_score, min_span_cost = _transition_bounds(transitions)
    gains = emission_margins.max(axis=0) + max_step_score
    if gains.max(initial=-np.inf) < min(0, min_span_cost):
        return
    prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=float)])
    is_candidate = (
        np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        - np.minimum.accumulate(prefix_sums[:-1])
        >= min_span_cost
    )
    for segment_start, segment_end in pairwise(run_offsets(is_candidate).tolist()):
        if is_candidate[segment_start]:
            tags = viterbi_decode(
                np.vstack(
                    [
                        np.zeros(segment_end - segment_start),
                        emission_margins[:, segment_start:segment_end],
                    ]
                ).T,
                transitions,
            )
            for start, end in pairwise(run_offsets(tags).tolist()):
                if tags[start] != OUTSIDE:
                    yield Span(
                        KINDS[tags[start] - 1],
                        segment_start + start,
                        segment_start + end,
                        learned=True,
                    )


def _transition_bounds(transitions: np.ndarray) -> tuple[float, float]:
    """Return the maximum transition score within a span and the minimum cost of entering and leaving one."""
    relative_scores = transitions - transitions[OUTSIDE, OUTSIDE]
    max_step_score = relative_scores[1:, 1:].max()
    return (
        max_step_score,
        max_step_score
        - relative_scores[OUTSIDE, 1:].max()
        - relative_scores[1:, OUTSIDE].max(),
    )


def _split_windows(text: bytes) -> np.ndarray:
    width = STRIDE + 2 * MARGIN
    starts = range(0, max(1, len(text)), STRIDE)
    padded = (b" " * MARGIN + text).ljust(starts[-1] + width)
    return np.frombuffer(
        b"".join([padded[start : start + width] for start in starts]), np.uint8
    ).reshape(-1, width)


def _emission_margins(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return each kind's emission score minus the ``OUTSIDE`` score, shaped (time, kind, window)."""
    emission_margins = np.empty((STRIDE, N_TAGS - 1, len(windows)), np.float32)
    for start in range(0, len(windows), _WINDOWS_PER_PASS):
        batch_slice = slice(start, start + _WINDOWS_PER_PASS)
        scores = network.emissions(windows[batch_slice].T, MARGIN)
        np.subtract(
            scores[:, 1:],
            scores[:, OUTSIDE, None],
            out=emission_margins[:, :, batch_slice],
        )
    return emission_margins
