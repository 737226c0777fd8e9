"""Test incrementally maintained token totals against a full recount of the expected documents."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caseflow.llm.token_counts import TokenLedger, count_tokens
from caseflow.llm.tokenizing import tokenizer_file
from caseflow.sources import files
from tests.llm.support import (
    create_corpus_df,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    collect_tuples,
)
from tests.support import get_file_mtimes, stopping_at

COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens int"
)


def expected_token_totals(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, *key, n_tokens in rows:
        doc_counts[tuple(key)] += 1
        token_counts[tuple(key)] += n_tokens
    return Counter((*key, doc_counts[key], token_counts[key]) for key in doc_counts)


def test_edge_case_counts_match_reference_for_each_tokenizer(spark):
    names = ["byte_bpe_50k.json", "word_bpe_49k.json"]
    documents = make_edge_case_documents()
    counts_df = count_tokens(
        create_corpus_df(spark, documents), [tokenizer_file(name) for name in names]
    )
    assert Counter(
        collect_tuples(
            counts_df.select(
                "doc_id", F.substring_index("tokenizer", "@", 1), "n_tokens"
            )
        )
    ) == Counter(
        (doc_id, Path(name).stem, len(ids))
        for name in names
        for (doc_id, _), ids in zip(
            documents,
            encode_with_reference_tokenizer(name, (text for _, text in documents)),
        )
    )


@pytest.mark.parametrize("batches_per_fold", [1, 50])
def test_totals_match_full_recount_after_each_batch(
    spark, tmp_path, either_plan, batches_per_fold
):
    rng, ledger, expected_rows = (
        random.Random(0),
        TokenLedger(spark, str(tmp_path), batches_per_fold),
        [],
    )
    column_values = (
        [None, *range(25)],
        ["hot", "hot", "rare", None],
        ["en", None],
        ["old", "new"],
        range(50),
    )
    for batch in range(3):
        rows = [tuple(map(rng.choice, column_values)) for _ in range(30)]
        deleted_ids = rng.choices([None, *range(30)], k=8)
        upserted_keys = {(row[0], row[3]) for row in rows}
        expected_rows = [
            row
            for row in expected_rows
            if row[0] is None
            or not (row[0] in deleted_ids or (row[0], row[3]) in upserted_keys)
        ] + rows
        deletes_df = spark.createDataFrame(
            [(doc_id, "clash") for doc_id in deleted_ids], "doc_id int, deleted string"
        )
        assert ledger.commit(
            f"batch {batch}", spark.createDataFrame(rows, COUNTS_SCHEMA), deletes_df
        )
        assert Counter(collect_tuples(ledger.totals())) == expected_token_totals(
            expected_rows
        )


def test_batch_is_applied_exactly_once_across_failures_and_retries(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().count() == 0
    assert ledger.commit(
        "nothing",
        count_tokens(
            create_corpus_df(spark, []), [tokenizer_file("byte_bpe_50k.json")]
        ),
    )
    first_df, second_df = (
        spark.createDataFrame([(1, source, "en", "v", 5)], COUNTS_SCHEMA)
        for source in "ab"
    )
    ledger.commit("first", first_df)
    with stopping_at(files, "write_json"):
        ledger.commit("second", second_df)
    # Simulate a partially written commit file.
    (tmp_path / "commits" / "00000002.json").write_text('{"nothing": ')
    assert collect_tuples(ledger.totals()) == [("a", "en", "v", 1, 5)]
    assert ledger.commit("second", second_df)
    mtimes_before = get_file_mtimes(tmp_path)
    assert not ledger.commit("first", first_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_tuples(ledger.totals()) == [("b", "en", "v", 1, 5)]
    assert sorted(collect_tuples(ledger.entries().select("source", "n_tokens"))) == [
        ("a", -5),
        ("a", 5),
        ("b", 5),
    ]


def test_compaction_drops_history_but_retains_committed_batch_ids(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), batches_per_fold=2)
    first_df, second_df, third_df = (
        spark.createDataFrame([(1, "a", "en", "v", n_tokens)], COUNTS_SCHEMA)
        for n_tokens in (5, 6, 7)
    )
    ledger.commit("first", first_df)
    ledger.commit("second", second_df)
    with stopping_at(files, "write_json"):
        ledger.commit("third", third_df)
    assert sorted(collect_tuples(ledger.entries().select("n_tokens"))) == [
        (-5,),
        (5,),
        (6,),
    ]
    assert ledger.commit("third", third_df)
    assert not ledger.commit("first", first_df)
    assert collect_tuples(ledger.entries()) == [(1, "a", "en", "v", 1, 7)]
    assert ledger.commit("withdrawal", deleted=third_df)
    assert collect_tuples(ledger.totals()) == []
