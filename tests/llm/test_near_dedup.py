"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from caseflow.llm import linking, near_dedup, queries
from caseflow.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    collect_tuples,
    split_words,
)
from tests.support import data_dir


def compute_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_dedup(documents, threshold_pct):
    shingle_sets = [(doc_id, compute_shingles(text)) for doc_id, text in documents]
    component = {doc_id: doc_id for doc_id, _ in documents}
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in shingle_sets if doc[0] is not None and doc[1]], 2
    ):
        n_shared = len(left & right)
        if 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared):
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return Counter(
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_numbered_text(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    at_threshold = [
        (60, make_numbered_text("a", 0, 1004)),
        (61, make_numbered_text("A", 0, 854)),
    ]
    below_threshold = [
        (62, make_numbered_text("b", 0, 1004)),
        (63, make_numbered_text("b", 0, 853)),
    ]
    short = [
        (64, "Two words"),
        (65, "two  WORDS"),
        (66, "two words more"),
        (67, "É"),
        (68, "é"),
    ]
    shared_id = [
        (69, generate_text(5, 30)),
        (70, generate_text(6, 30)),
        (71, generate_text(5, 30)),
        (71, generate_text(6, 31)),
    ]
    documents = [
        *make_edge_case_documents(),
        *at_threshold,
        *below_threshold,
        *short,
        *shared_id,
        (72, generate_text(0, 59_000)),
    ]
    assert Counter(
        collect_tuples(
            mark_near_duplicates(create_corpus_df(spark, documents), Similarity(85))
        )
    ) == brute_force_near_dedup(documents, 85)


def test_finds_components_spanning_multiple_blocks(spark, either_plan):
    rng = random.Random(1)
    cluster = [
        apply_random_edits(generate_text(1, 200), rng, rng.randrange(7))
        for _ in range(60)
    ]
    variants = [apply_random_edits(text, rng, 1) for text in cluster[:30]]
    chain = [make_numbered_text("c", 12 * step, 12 * step + 150) for step in range(30)]
    texts = [*cluster, *variants, *chain]
    documents = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = mark_near_duplicates(create_corpus_df(spark, documents), block_documents=8)
    assert Counter(collect_tuples(result)) == brute_force_near_dedup(documents, 80)


def make_templated_pages(count):
    """Generate pages from a shared template with 77% pairwise Jaccard similarity."""
    return [
        f"{make_numbered_text('form', 0, 204)} {make_numbered_text(f'{page}-', 0, 30)}"
        for page in range(count)
    ]


def test_distinguishes_templated_pages_without_all_pairs_comparison(spark, monkeypatch):
    assignment_counts = []
    spanning_edges = linking._spanning_edges

    def spanning_edges_spy(block_assignments, *args):
        assignment_counts.append(block_assignments.count())
        return spanning_edges(block_assignments, *args)

    monkeypatch.setattr(linking, "_spanning_edges", spanning_edges_spy)
    documents = list(enumerate(make_templated_pages(400)))
    result = mark_near_duplicates(create_corpus_df(spark, documents), block_documents=8)
    assert Counter(collect_tuples(result)) == brute_force_near_dedup(documents, 80)
    assert sum(assignment_counts) < 400 * 400 / 8 * 0.75


def test_finds_all_near_duplicates_among_templated_pages(spark):
    pages = make_templated_pages(90)
    extended_pages = [f"{page} end" for page in pages[:20]]
    at_threshold = [
        f"{make_numbered_text('form', 0, 204)} {make_numbered_text(prefix, 0, 25)}"
        for prefix in "xy"
    ]
    below_threshold = (
        f"{make_numbered_text('form', 0, 204)} {make_numbered_text('z', 0, 26)}"
    )
    documents = [
        *enumerate([*pages, *extended_pages, *at_threshold, below_threshold]),
        (40, f"{pages[41]} end"),
        (50, pages[50]),
    ]
    result = mark_near_duplicates(create_corpus_df(spark, documents), block_documents=8)
    assert Counter(collect_tuples(result)) == brute_force_near_dedup(documents, 80)


def test_shared_boilerplate_produces_no_inverted_index_entries(spark):
    texts = [
        f"{generate_text(0, 60)} {generate_text(seed, 80)}" for seed in range(1, 200)
    ]
    sketches = Similarity().sketch(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    assert (
        near_dedup._build_inverted_index(
            spark.createDataFrame(pa.table(sketches))
        ).count()
        == 0
    )


def test_estimate_accepts_similar_pairs_and_rejects_dissimilar_pairs():
    for seed in range(100):
        texts = [
            make_numbered_text(f"{seed}-", start, start + 904)
            for start in (0, 100, 600)
        ]
        sketches = Similarity().sketch(
            pa.record_batch({"doc_id": [1, 2, 3], "text": texts})
        )
        assert Similarity().estimate(sketches)[0, 1:].tolist() == [True, False]


@pytest.mark.parametrize(
    ("documents", "kept_ids"),
    [
        ([], set()),
        (
            [
                (2, generate_text(1, 99)),
                (1, generate_text(1, 90)),
                (3, None),
                (4, None),
                (None, generate_text(1, 99)),
            ],
            {1, 3, 4, None},
        ),
    ],
)
def test_drop_near_duplicates_preserves_one_document_per_group(
    spark, documents, kept_ids
):
    docs = create_corpus_df(spark, documents)
    assert Counter(collect_tuples(drop_near_duplicates(docs))) == Counter(
        row for row in collect_tuples(docs) if row[0] in kept_ids
    )


def test_query_matches_brute_force(spark):
    assert Counter(
        collect_tuples(queries.near_copies(spark, data_dir("sf0.01")))
    ) == brute_force_near_dedup(load_sample_documents(), 85)
