"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from unittest import mock

from tests.helpers import assert_rows_equal, texts
from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tillhouse.llm import jaccard, linking


def generate_near_duplicate_corpus(seed):
    """Generate clusters that span the similarity threshold, a chain of edits, and texts of high-frequency words."""
    rng = random.Random(seed)
    originals = [generate_text(rng, size) for size in (12, 40, 90)]
    corpus = [
        replace_random_words(rng, original, rng.randrange(7))
        for original in originals
        for _ in range(40)
    ]
    for _ in range(25):
        corpus.append(replace_random_words(rng, corpus[-1], 2))
    corpus += [generate_text(rng, rng.randrange(12), vocabulary=2) for _ in range(80)]
    rng.shuffle(corpus)
    return list(enumerate(corpus, start=-3))


def test_components_match_brute_force_with_borderline_pairs_and_frequent_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "SHARE_GROUPS", 4)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 10)
    rows = generate_near_duplicate_corpus(1)
    component_ids = brute_force.min_id_by_component(
        dict(rows), brute_force.jaccard_edges(rows, 3, 75)
    )
    expected = [
        (doc_id, len(brute_force.shingles(text, 3)), component_ids[doc_id])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        jaccard.cluster_near_duplicates(
            documents(spark, rows), shingle_words=3
        ).collect(),
        expected,
    )


def test_pairs_and_membership_cover_all_edges(spark):
    rows = generate_near_duplicate_corpus(2)
    pairs_df, membership_df = jaccard.similar_pairs(
        documents(spark, rows), shingle_words=2, threshold=0.6
    )
    representative_by_id = dict(membership_df.collect())
    edges = brute_force.jaccard_edges(rows, 2, 60)
    expected = {
        tuple(sorted(representative_by_id.get(doc_id, doc_id) for doc_id in edge))
        for edge in edges
    }
    assert texts(pairs_df, "left_id", "right_id") == sorted(
        (left, right) for left, right in expected if left != right
    )


def test_dedup_keeps_min_id_and_schema_with_edge_cases_and_threshold_ties(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 150_000)
    # A shingle overlap of 3/4 is exactly at the threshold; 2/3 is below it.
    rows = [
        (1, "a b c d e f g"),
        (2, "A b\tc d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    rows += [
        (5, "É x"),
        (6, "é x"),
        (7, "É  X"),
        (8, long_text),
        (9, replace_random_words(rng, long_text, 50)),
    ]
    rows += [(10, "repeated row")] * 2 + [(None, "repeated row")]
    rows += [(11, "repeated row"), (11, "shared id"), (12, "shared id")]
    rows += enumerate(EDGE_CASE_TEXTS[:3] * 2, start=20)
    docs_df = documents(spark, rows)
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert texts(deduped_df, "doc_id") == list(
        zip([1, 3, 4, 5, 6, 8, 10, 10, *range(20, 26), None])
    )


def test_large_near_duplicate_cluster_needs_few_verifications_per_document(spark):
    rng = random.Random(4)
    original = generate_text(rng, 200)
    rows = list(
        enumerate(
            replace_random_words(rng, original, rng.randrange(3)) for _ in range(1500)
        )
    )
    verified_counts = []
    original_verify = jaccard._PrefixJoin.verify

    def verify_and_count(join, pairs):
        edges_df = original_verify(join, pairs)
        verified_counts.append(edges_df.count())
        return edges_df

    with mock.patch.object(jaccard._PrefixJoin, "verify", verify_and_count):
        clusters_df = jaccard.cluster_near_duplicates(documents(spark, rows))
    assert texts(clusters_df.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(verified_counts) < 10 * len(rows)


def test_empty_input_returns_no_rows(no_documents):
    assert jaccard.cluster_near_duplicates(no_documents).collect() == []
