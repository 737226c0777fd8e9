"""Test substring deduplication against a brute-force comparison of word n-grams."""

import random
from collections import Counter

import pytest

from caseflow.llm import queries
from caseflow.llm.substrings import remove_duplicate_substrings
from caseflow.statements import get_sql_statement
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    run_sql,
    collect_tuples,
    split_words,
)
from tests.support import assert_same_rows, data_dir


def expected_deduplicated_words(documents, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in documents:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in documents:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )


def collect_document_words(df):
    return Counter((row.doc_id, tuple(split_words(row.text))) for row in df.collect())


def test_merges_overlapping_and_adjacent_windows_into_one_interval(spark):
    documents = [
        (1, "a b c d x e f g"),
        (2, "a b\tc d e f g\nnew  a b c"),
        (3, "p q r p q r"),
        (4, "a b"),
    ]
    docs_df = create_corpus_df(spark, documents)
    deduped_df = remove_duplicate_substrings(docs_df, window=3)
    assert_same_rows(
        deduped_df.drop("text", "intervals"), docs_df.drop("text", "intervals")
    )
    assert sorted(collect_tuples(deduped_df.select("doc_id", "text", "intervals"))) == [
        (1, "a b c d x e f g", []),
        (2, "new  ", [(0, 7), (8, 11)]),
        (3, "p q r p q r", []),
        (4, "a b", []),
    ]


def test_default_window_removes_50_word_duplicates_but_not_49(spark):
    passage = generate_text(7, 50).split()
    documents = [
        (5, " ".join(passage)),
        (6, " ".join(["new", *passage])),
        (7, " ".join(["new", *passage[1:], "end"])),
    ]
    word_counts = {
        row.doc_id: len(split_words(row.text))
        for row in remove_duplicate_substrings(
            create_corpus_df(spark, documents)
        ).collect()
    }
    assert word_counts == {5: 50, 6: 1, 7: 51}


@pytest.mark.parametrize("bucket_bytes", [700, 10**6])
def test_matches_brute_force_on_random_texts(spark, either_plan, bucket_bytes):
    rng = random.Random(bucket_bytes)
    documents = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randrange(40))))
        for doc_id in range(-20, 130)
    ]
    deduped_df = remove_duplicate_substrings(
        create_corpus_df(spark, documents, 5), window=5, bucket_bytes=bucket_bytes
    )
    assert collect_document_words(deduped_df) == Counter(
        expected_deduplicated_words(documents, 5)
    )


def test_handles_edge_cases_and_heavily_duplicated_passage(spark):
    overlapping_docs = [
        (100 + i, f"{generate_text(100 + i, 9)} {generate_text(2, 70)}")
        for i in range(200)
    ]
    documents = [
        *make_edge_case_documents(),
        *overlapping_docs,
        (400, f"start {generate_text(0, 60_000)}"),
    ]
    assert collect_document_words(
        remove_duplicate_substrings(create_corpus_df(spark, documents))
    ) == Counter(expected_deduplicated_words(documents, 50))


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, documents):
    deduped_df = remove_duplicate_substrings(create_corpus_df(spark, documents)).select(
        "doc_id", "text", "intervals"
    )
    assert collect_tuples(deduped_df) == [(doc_id, "", []) for doc_id, _ in documents]


def test_repeated_passages_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    expected = run_sql(get_sql_statement(queries.repeated_passages), folder)
    assert_same_rows(queries.repeated_passages(spark, folder), expected)
