"""Tests for exact deduplication and the prefilter that reduces its shuffle size."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caseflow.llm import queries
from caseflow.llm.exact_dedup import (
    drop_duplicates,
    mark_duplicates,
    split_duplicate_candidates,
)
from caseflow.statements import get_sql_statement
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    run_sql,
    collect_tuples,
)
from tests.support import assert_same_rows, data_dir, get_physical_plan

DOCUMENTS = [
    *make_edge_case_documents(),
    (60, "a  b\n"),
    (61, "a\tb "),
    (62, "a b"),
    (63, "A b"),
    (None, "a b"),
    *(
        (100 + i, generate_text(i % 120, 5) if i % 3 else "one hot text")
        for i in range(300)
    ),
]


def group_duplicates(documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return [
        sorted(group, key=lambda doc: (doc[0] is None, doc[0] or 0))
        for group in groups.values()
    ]


@pytest.mark.parametrize("filter_words", [1, 2**22])
def test_keeps_one_row_per_group_regardless_of_filter_size(
    spark, either_plan, filter_words
):
    expected = Counter(
        (doc_id, group[0][0], len(group), rank == 0)
        for group in group_duplicates(DOCUMENTS)
        for rank, (doc_id, _) in enumerate(group)
    )
    assert (
        Counter(
            collect_tuples(
                mark_duplicates(create_corpus_df(spark, DOCUMENTS), filter_words).drop(
                    "text_sha256"
                )
            )
        )
        == expected
    )


def test_drop_duplicates_preserves_first_row_per_group(spark):
    docs = create_corpus_df(spark, DOCUMENTS)
    deduplicated = drop_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert get_physical_plan(deduplicated).count("sha2(") == 2
    assert Counter(
        collect_tuples(deduplicated.select("doc_id", "text", "digest"))
    ) == Counter((*group[0], "clash") for group in group_duplicates(DOCUMENTS))


def test_prefilter_finds_cross_partition_duplicates_with_few_false_positives(spark):
    df = spark.range(0, 60_500, 1, 7).select(
        (F.col("id") % 60_000).cast("string").alias("digest")
    )
    candidates, unique_rows = split_duplicate_candidates(df, 60_500)
    assert candidates.where(F.col("digest").cast("long") < 500).count() == 1000
    assert unique_rows.count() == 60_500 - candidates.count() > 0.99 * 59_500
    assert "hashpartitioning" not in get_physical_plan(unique_rows)


def test_empty_corpus_has_no_duplicates(spark):
    assert (
        mark_duplicates(create_corpus_df(spark, [])).count()
        == drop_duplicates(create_corpus_df(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        queries.exact_copies(spark, folder),
        run_sql(get_sql_statement(queries.exact_copies), folder),
    )
