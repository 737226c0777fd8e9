"""Train the PII tagger on a bounded sample and apply it, along with the regex patterns, to the full corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.corpus import sanitized_text
from caseflow.llm.pii.decoding import tag_texts
from caseflow.llm.pii.examples import Example, generate_synthetic_examples
from caseflow.llm.pii.network import Network, fit
from caseflow.llm.pii.patterns import KINDS, Span, encode_symbols, find_pattern_spans
from caseflow.llm.tasks import make_text_udf

# Predicted spans below this length or number of distinct characters are not considered identifying.
MIN_LEARNED_CHARS, MIN_LEARNED_VARIETY = 8, 3

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "learned": pa.bool_()}
)
_TRIM_CHARS = b" \t\r\n\"'.,;:"
_TRAINING_WINDOW = 72
_EXCERPT_CHARS = 140


@dataclass(frozen=True)
class TrainingSettings:
    """Tagger settings. Training runs on the driver, uses at most ``sample_rows`` short excerpts, and takes seconds."""

    sample_rows: int = 12_000
    hidden: int = 12
    steps: int = 1000
    seed: int = 0


def train_on_labels(
    labelled_docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Network:
    """Train on rows with a ``text`` and its ``spans``, each with ``kind`` (one of ``KINDS``), ``start`` and ``end``.

    The sample is drawn from one excerpt centered on each span, plus one at a pseudorandom offset in each row.
    """
    spans = F.coalesce("spans", F.array())
    midpoints = F.array_append(
        F.transform(spans, lambda span: F.floor((span.start + span.end) / 2)),
        _hashed_offset(),
    )
    start = F.greatest(F.col("middle") - _EXCERPT_CHARS // 2, F.lit(0))
    overlapping_spans = F.filter(
        "spans", lambda span: (span.end > start) & (span.start < start + _EXCERPT_CHARS)
    )
    excerpts = labelled_docs.select(
        "text", spans.alias("spans"), F.explode(midpoints).alias("middle")
    ).select(
        F.substring(sanitized_text(), start + 1, _EXCERPT_CHARS).alias("text"),
        F.transform(
            overlapping_spans,
            lambda span: F.struct(span.kind, span.start - start, span.end - start),
        ).alias("spans"),
    )
    examples = [
        (row.text, [Span(*span) for span in row.spans])
        for row in _sample_excerpts(excerpts, settings).collect()
    ]
    return train(examples, settings)


def train_on_corpus(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Network:
    """Train on an unlabelled corpus, using pattern matches and synthetic values injected into its excerpts."""
    excerpts = docs.select(
        F.substring(sanitized_text(), _hashed_offset(), _EXCERPT_CHARS).alias("text")
    )
    sample = _sample_excerpts(excerpts, settings).toArrow()["text"].to_pylist()
    return train(
        generate_synthetic_examples(sample, settings.sample_rows, settings.seed),
        settings,
    )


def train(
    examples: Iterable[Example], settings: TrainingSettings = TrainingSettings()
) -> Network:
    """Train on the center window of each short example. Raises ``ValueError`` for empty input or an unknown kind."""
    windows = [_labelled_window(*example) for example in examples]
    if not windows:
        raise ValueError("There are no labelled texts to train on.")
    symbols, tags = map(np.array, zip(*windows))
    return fit(symbols, tags, settings.hidden, settings.steps, settings.seed)


def find_spans(docs: DataFrame, network: Network) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind (in ``KINDS`` order) and then by start.

    All pattern matches are included. Predicted spans are trimmed of surrounding quotes and whitespace and expanded
    to whole alphanumeric runs. They are dropped if they are too short or too uniform to be identifying, or mostly
    covered by pattern matches. An empty text has no spans, and ids do not affect detection.
    """
    spans_udf = make_text_udf(
        docs.sparkSession, partial(_span_lists, network=network), _SPANS_SCHEMA
    )
    return docs.select("doc_id", spans_udf(sanitized_text()).alias("spans"))


def redact(docs: DataFrame, network: Network) -> DataFrame:
    """Replace each group of overlapping spans with a placeholder such as ``[EMAIL]``.

    All rows are returned, and null texts stay null.
    """
    mask_udf = make_text_udf(
        docs.sparkSession, partial(_mask_texts, network=network), "string"
    )
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), mask_udf(sanitized_text()))
    )


def _hashed_offset() -> Column:
    return F.pmod(F.xxhash64("text"), F.length(sanitized_text()) + 1)


def _sample_excerpts(excerpts: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Sample the distinct excerpts with the lowest hashes.

    Prefiltering on a hash threshold avoids having every task send its own full top-k.
    """
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "text"), F.lit(2**53)) / 2**53
    )
    candidates = excerpts.where(
        hash_fraction * excerpts.count() < 2 * settings.sample_rows
    )
    return (
        candidates.distinct()
        .orderBy(hash_fraction, *excerpts.columns)
        .limit(settings.sample_rows)
    )


def _labelled_window(text: str, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(encode_symbols(text).ljust(_TRAINING_WINDOW), np.uint8)
    tags = np.zeros(len(symbols), np.uint8)
    for span in spans:
        tags[max(0, span.start) : span.end] = 1 + KINDS.index(span.kind)
    start = (len(symbols) - _TRAINING_WINDOW) // 2
    return (
        symbols[start : start + _TRAINING_WINDOW],
        tags[start : start + _TRAINING_WINDOW],
    )


def _detect_spans(texts: list[str], network: Network) -> Iterator[list[Span]]:
    encoded_texts = [encode_symbols(text) for text in texts]
    for symbols, predicted_spans in zip(
        encoded_texts, tag_texts(network, encoded_texts)
    ):
        pattern_spans = list(find_pattern_spans(symbols))
        yield (
            [
                *pattern_spans,
                *_additional_spans(symbols, predicted_spans, pattern_spans),
            ]
            if predicted_spans
            else pattern_spans
        )


def _additional_spans(
    symbols: bytes, predicted_spans: list[Span], pattern_spans: list[Span]
) -> Iterator[Span]:
    is_matched = np.zeros(len(symbols), bool)
    for span in pattern_spans:
        is_matched[span.start : span.end] = True
    prev_end = 0
    for kind, start, end, _ in predicted_spans:
        start = end - len(symbols[max(start, prev_end) : end].lstrip(_TRIM_CHARS))
        end = start + len(symbols[start:end].rstrip(_TRIM_CHARS))
        is_identifying = (
            end - start >= MIN_LEARNED_CHARS
            and len(set(symbols[start:end])) >= MIN_LEARNED_VARIETY
        )
        if not is_identifying or is_matched[start:end].mean() > 0.5:
            continue
        while start > prev_end and symbols[start - 1 : start + 1].isalnum():
            start -= 1
        while end < len(symbols) and symbols[end - 1 : end + 1].isalnum():
            end += 1
        prev_end = end
        yield Span(kind, start, end, learned=True)


def _span_lists(texts: pa.Array, network: Network) -> pa.Array:
    detected_spans = _detect_spans(texts.to_pylist(), network)
    sorted_spans = [
        sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
        for spans in detected_spans
    ]
    return pa.array(sorted_spans, pa.list_(_SPAN_TYPE))


def _mask_texts(texts: pa.Array, network: Network) -> pa.Array:
    strings = texts.to_pylist()
    return pa.array(
        list(map(_mask_text, strings, _detect_spans(strings, network))), pa.string()
    )


def _mask_text(text: str, spans: list[Span]) -> str:
    parts, prev_end = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= prev_end:
            parts += [text[prev_end : span.start], f"[{span.kind.upper()}]"]
        prev_end = max(prev_end, span.end)
    return "".join([*parts, text[prev_end:]])
