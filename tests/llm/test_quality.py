"""Test quality metrics against a pure-Python reference and verify the risk guarantee of calibrated thresholds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import binomial, quality, queries
from caseflow.llm.corpus import read_labels
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    collect_tuples,
    split_words,
)
from tests.support import data_dir, get_physical_plan


def expected_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        len(lines),
        sum(map(str.isupper, words)),
        sum(not any(map(str.isalpha, word)) for word in words),
    )


def make_symbol_heavy_text(seed):
    return generate_text(seed, 60).replace(" ", "## ")


def test_metrics_match_python_reference(spark):
    repetition_cases = [
        (80, "a b c x a b c"),
        (81, "a a a a"),
        (82, "a b\n \n \na b\na b \na b"),
        (83, "c x a"),
        (84, "A 1 #"),
    ]
    documents = [
        *make_edge_case_documents(),
        *repetition_cases,
        *load_sample_documents("sf0.001"),
    ]
    metrics_df = quality.compute_metrics(create_corpus_df(spark, documents)).drop(
        "stratum"
    )
    assert Counter(collect_tuples(metrics_df)) == Counter(
        (doc_id, *expected_quality_counts(text)) for doc_id, text in documents
    )


def test_binomial_upper_bound_is_exact():
    bound = binomial.upper_bound(3, 40, 0.05)
    assert sum(
        math.comb(40, k) * bound**k * (1 - bound) ** (40 - k) for k in range(4)
    ) == pytest.approx(0.05)
    assert binomial.upper_bound(0, 100, 0.01) == pytest.approx(1 - 0.01 ** (1 / 100))
    assert binomial.upper_bound(0, 0, 0.05) == binomial.upper_bound(7, 7, 0.05) == 1


def test_choose_level_controls_risk_when_stricter_levels_always_score_higher():
    rng = np.random.default_rng(0)
    true_risks = np.linspace(0.005, 0.1, quality.LEVELS)
    bad_rejected = 1000 * np.arange(quality.LEVELS)
    levels = []
    for _ in range(300):
        good_rejected = (rng.random(400)[:, None] < true_risks).sum(axis=0)
        levels.append(
            quality.choose_level(
                400, good_rejected, bad_rejected, risk=0.05, error=0.1
            )[0]
        )
    risks = np.array([0 if level is None else true_risks[level] for level in levels])
    assert np.mean(risks > 0.05) <= 0.1
    assert risks.mean() > 0.02


def test_each_stratum_is_calibrated_on_its_own_labels(spark, either_plan):
    # Symbols indicate low quality in prose but are normal in code. The null stratum has too few labels.
    strata = {
        "prose": [(generate_text(seed, 60), 1) for seed in range(100)]
        + [(make_symbol_heavy_text(seed), 0) for seed in range(10)],
        "code": [(make_symbol_heavy_text(seed), 1) for seed in range(100)],
        None: [(generate_text(seed, 60), 1) for seed in range(70)]
        + [(make_symbol_heavy_text(0), 0)],
    }
    rows = [
        (text, lang, label) for lang, texts in strata.items() for text, label in texts
    ]
    rows += [
        (make_symbol_heavy_text(1), "prose", None),
        (generate_text(1, 49), "code", 1),
        (make_symbol_heavy_text(1), "unlabelled", None),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string, quality int",
    )
    calibration_df = quality.calibrate(
        quality.compute_metrics(docs_df.union(docs_df)), docs_df.union(docs_df)
    )
    by_stratum = {row.stratum: row for row in calibration_df.collect()}
    assert {name: row.n_good for name, row in by_stratum.items()} == {
        "prose": 100,
        "code": 100,
        "": 70,
    }
    # 70 good labels are enough for a single stratum, but not once the error budget is split across three.
    assert binomial.upper_bound(0, 70, 0.05) < 0.05
    assert by_stratum[""].level is None and by_stratum["code"].level is None
    assert (by_stratum["prose"].good_rejected, by_stratum["prose"].bad_rejected) == (
        0,
        10,
    )
    assert by_stratum["prose"].risk_bound == pytest.approx(1 - (0.05 / 3) ** (1 / 100))
    filtered_df = quality.drop_rejected(docs_df, calibration_df)
    assert dict(collect_tuples(filtered_df.groupBy("lang").count())) == {
        "prose": 100,
        "code": 100,
        None: 71,
        "unlabelled": 1,
    }


def test_only_base_rules_apply_without_labels(spark):
    unique_prefix = " ".join(f"w{i}" for i in range(25))
    documents = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 49)),
        (3, f"{unique_prefix}{' a' * 25}"),
        (4, f"{unique_prefix}{' a' * 26}"),
    ]
    docs_df = create_corpus_df(
        spark,
        [
            *documents,
            (5, None),
            (None, generate_text(2, 60)),
            (1, generate_text(1, 50)),
        ],
    )
    calibration_df = quality.calibrate(
        quality.compute_metrics(docs_df),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    filtered_df = quality.drop_rejected(docs_df, calibration_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, 3: 1, None: 1}
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert (
        quality.drop_rejected(create_corpus_df(spark, []), calibration_df).count() == 0
    )


def test_quality_verdicts_keeps_good_documents_and_rejects_bad_ones(spark):
    folder = data_dir("sf0.1")
    verdicts_df = queries.quality_verdicts(spark, folder).where(~F.col("base_failed"))
    by_label = verdicts_df.join(read_labels(spark, folder), "doc_id").groupBy("quality")
    retention_rates = dict(
        collect_tuples(by_label.agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.02
