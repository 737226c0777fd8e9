"""Quality filtering rules with cutoffs calibrated per stratum on labelled documents.

Two base rules are fixed. The others tighten together over a grid of strictness levels defined before any label
is seen, so all labels are held out for testing. This follows Angelopoulos et al., "Learn then Test" (2021).

A level is certified in a stratum if the exact binomial upper bound on its false rejection rate (the fraction of
good documents rejected) is within the allowed risk. Levels are tested from lenient to strict until one fails
(fixed-sequence testing), which needs no multiple-testing correction, and the error probability is split across
strata (Bonferroni). With the stated confidence, the risk bound then holds simultaneously for all certified levels
in all strata, so each stratum can select its best one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm import binomial
from caseflow.llm.arrays import from_binary, row_sums
from caseflow.llm.corpus import materialize_table, sanitized_text
from caseflow.llm.tasks import Batches, map_partitions, make_text_udf
from caseflow.llm.words import Words
from caseflow.operators.skew import join_lookup
from caseflow.operators.sparse_joins import prefilter_by_keys

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LEVELS = 16
SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouted",
    "n_letterless",
)

_REPEAT_WINDOW = 3


class Rule(NamedTuple):
    """Rejects documents whose ``count`` / ``per`` ratio exceeds a cutoff between ``lenient`` and ``strict``."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoffs(self) -> Column:
        """Return an array column with the cutoff for each level."""
        return F.lit(np.geomspace(self.lenient, self.strict, LEVELS).round(4).tolist())

    def value(self) -> Column:
        """Return the ratio compared against the cutoff, or null for a text without words."""
        return F.try_divide(self.count, self.per)


RULES = (
    Rule("symbols", "n_symbols", "n_words", 1.0, 0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("shouting", "n_shouted", "n_words", 0.9, 0.2),
    Rule("letterless_words", "n_letterless", "n_words", 0.8, 0.2),
    Rule("long_words", "word_chars", "n_words", 30.0, 10.0),
)


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability ``confidence``, the false rejection rate is at most ``risk`` in every stratum.

    This applies only to documents that pass the base rules, and assumes the labelled ones are a random sample.
    """

    risk: float = 0.05
    confidence: float = 0.95


def compute_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, ``stratum`` and ``COUNTS`` columns. A null stratum becomes an empty string.

    - ``n_words``, ``word_chars``: number of words, and their total length in code points
    - ``n_symbols``: number of characters that are in ``SYMBOLS``
    - ``n_lines``, ``n_dup_lines``: number of non-blank lines, and how many of them duplicate an earlier line
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text
    - ``n_shouted``, ``n_letterless``: number of all-caps words, and of words with no letters
    """
    return _compute_metrics(docs, stratum, F.col("doc_id"))


def compute_labelled_metrics(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Run ``compute_metrics`` on the labelled rows that ``calibrate`` needs. A few unlabelled rows may be included."""
    prefiltered_docs = prefilter_by_keys(
        docs.select("doc_id", "text", stratum), labels.select("doc_id")
    )
    return materialize_table(
        compute_metrics(prefiltered_docs, stratum), "labelled-counts"
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Return each stratum's certified ``level`` with the fewest errors, its ``cutoffs`` and supporting statistics.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values are ignored. Documents and labels
    are deduplicated, and a document is good if any of its labels is 1. Ties are broken by taking the median tied
    level. A stratum with too few good labels to certify any level gets a null level and null cutoffs.
    """
    deduped_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    levels = (
        metrics.where(~_fails_base_rules())
        .groupBy("doc_id", "stratum")
        .agg(F.min(_levels_passed(rules)).alias("levels_passed"))
    )

    def build_count_aggs(name: str, quality: int) -> list[Column]:
        has_label = F.col("quality") == quality
        rejected_counts = [
            F.count_if(has_label & (F.col("levels_passed") <= level))
            for level in range(LEVELS)
        ]
        return [
            F.count_if(has_label).alias(f"n_{name}"),
            F.array(*rejected_counts).alias(f"{name}_rejected"),
        ]

    label_counts = (
        levels.join(deduped_labels.hint("merge"), "doc_id")
        .groupBy("stratum")
        .agg(*build_count_aggs("good", 1), *build_count_aggs("bad", 0))
    )
    label_counts = materialize_table(label_counts, "label-tallies")
    error = (1 - guarantee.confidence) / max(1, label_counts.count())
    chosen_levels = map_partitions(
        label_counts,
        partial(_choose_levels, risk=guarantee.risk, error=error),
        f"{label_counts.schema.toDDL()}, level int, risk_bound double",
    )
    level = F.col("level")
    cutoffs = F.struct(
        *(F.get(rule.cutoffs(), level).alias(rule.name) for rule in rules)
    )
    rejected_at_level = {
        name: F.get(name, level) for name in ("good_rejected", "bad_rejected")
    }
    return materialize_table(
        chosen_levels.withColumns({**rejected_at_level, "cutoffs": cutoffs}),
        "quality-cutoffs",
    )


def choose_level(
    n_good: int,
    good_rejected: Sequence[int],
    bad_rejected: Sequence[int],
    risk: float,
    error: float,
) -> tuple[int | None, float]:
    """Return the best certified level and its risk bound, given how many labelled documents each level rejects."""
    all_bounds = (
        binomial.upper_bound(n_rejected, n_good, error) for n_rejected in good_rejected
    )
    bounds = list(takewhile(lambda bound: bound <= risk, all_bounds))
    if not bounds:
        return None, 0.0
    gains = np.subtract(bad_rejected, good_rejected)[: len(bounds)]
    best_levels = np.flatnonzero(gains == gains.max())
    level = int(best_levels[(len(best_levels) - 1) // 2])
    return level, bounds[level]


def apply_rules(
    metrics: DataFrame, calibration: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the names of the ``failed_rules`` to each row.

    An empty text fails the base rules. A stratum without cutoffs uses only the base rules. Ids do not affect the result.
    """
    failure_exprs = (
        F.when(rule.value() > F.col("cutoffs")[rule.name], rule.name) for rule in rules
    )
    failed_rules = F.array_compact(F.array(*failure_exprs))
    return join_lookup(
        metrics, calibration.select("stratum", "cutoffs"), ["stratum"]
    ).select(
        *metrics.columns,
        _fails_base_rules().alias("base_failed"),
        (~_fails_base_rules() & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def drop_rejected(
    docs: DataFrame,
    calibration: DataFrame,
    rules: Sequence[Rule] = RULES,
    stratum: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``apply_rules``, unchanged. Filtering is map-side, so no text is shuffled."""
    return (
        apply_rules(
            _compute_metrics(docs, stratum, F.struct("*").alias("row")),
            calibration,
            rules,
        )
        .where("kept")
        .select("row.*")
    )


def _compute_metrics(
    docs: DataFrame, stratum: str, passthrough_col: Column
) -> DataFrame:
    counts_udf = make_text_udf(
        docs.sparkSession,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNTS),
    )
    stratum_col = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    with_counts = docs.select(
        passthrough_col, stratum_col, counts_udf(sanitized_text()).alias("counts")
    )
    return with_counts.select(*with_counts.columns[:-1], "counts.*")


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _levels_passed(rules: Sequence[Rule]) -> Column:
    def count_passed_levels(rule: Rule) -> Column:
        return LEVELS - F.size(
            F.filter(rule.cutoffs(), lambda cutoff: rule.value() > cutoff)
        )

    return F.array_min(F.array(*map(count_passed_levels, rules)))


def _choose_levels(batches: Batches, risk: float, error: float) -> Batches:
    for batch in batches:
        label_counts = zip(
            *(
                batch[name].to_pylist()
                for name in ("n_good", "good_rejected", "bad_rejected")
            )
        )
        levels, bounds = zip(
            *(
                choose_level(*stratum_counts, risk, error)
                for stratum_counts in label_counts
            )
        )
        yield batch.append_column("level", pa.array(levels, pa.int32())).append_column(
            "risk_bound", pa.array(bounds)
        )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    vocabulary = words.vocabulary
    vocab_bytes, word_offsets = from_binary(vocabulary)

    def sum_per_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return row_sums(np.asarray(vocab_values)[words.codes], words.borders)

    n_lines, n_dup_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(
            row_sums(np.isin(vocab_bytes, list(SYMBOLS)), word_offsets)
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": row_sums(_in_repeated_window(words), words.borders),
        "n_lines": n_lines,
        "n_shouted": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_letterless": words.counts
        - sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    keys = np.sort(text_indices << 32 | codes)
    dup_text_indices = keys[1:][keys[1:] == keys[:-1]] >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        dup_text_indices, minlength=len(texts)
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    text_indices, starts = words.windows(_REPEAT_WINDOW)
    keys = words.hash_runs(starts, _REPEAT_WINDOW) + text_indices
    order = np.argsort(keys)
    dup_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[order[np.concatenate([dup_positions, dup_positions + 1])], None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return is_repeated
