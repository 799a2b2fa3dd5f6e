"""Tests for the predefined queries with production settings, on a small synthetic corpus with edge cases."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
)
from tillhouse.llm import queries
from tillhouse.session import map_concurrently
from tillhouse.sources.folder import ParquetStore

JUNK, TOXIC = range(0, 200, 7), range(1, 200, 6)


def generate_sample_texts():
    rng = random.Random(1)
    texts = [generate_text(rng, 120) for _ in range(200)]
    texts = [
        text.replace(" ", " ### ") if doc_id in JUNK else text
        for doc_id, text in enumerate(texts)
    ]
    texts = [
        text + " You grubnik." * (doc_id in TOXIC) for doc_id, text in enumerate(texts)
    ]
    return [*texts, texts[2], replace_random_words(rng, texts[3], 1), *EDGE_CASE_TEXTS]


TEXTS = generate_sample_texts()
ROWS = list(enumerate(TEXTS))
ITEMS = [(9, TEXTS[4][:200]), (10, TEXTS[4][300:450]), (11, None)]


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the sorted rows of each query, keyed by query function."""
    store = ParquetStore(spark, str(tmp_path_factory.mktemp("corpus")))
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC)) for doc_id in range(200)
    ]
    store.replace("documents", documents(spark, ROWS))
    store.replace("labels", table(spark, "doc_id long, quality int, toxic int", labels))
    store.replace("benchmark", table(spark, "item_id long, text string", ITEMS))
    store.replace(
        "pages",
        table(
            spark,
            "page_id long, url string, html string",
            [(1, "u", "<nav>a</nav>b &lt; c")],
        ),
    )
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.3]), (3, [1.0, 0.6]), (4, None)]
    store.replace(
        "embeddings", table(spark, "vec_id long, embedding array<float>", vectors)
    )
    query_fns = [
        queries.near_duplicate_classes,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.embedding_duplicates,
        queries.packed_sequences,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.page_texts,
    ]
    return dict(
        zip(
            query_fns,
            map_concurrently(
                spark,
                lambda query: sorted(query(spark, store.root).collect()),
                query_fns,
            ),
        )
    )


def test_repeated_passages(results):
    expected = enumerate(brute_force.remove_repeated_substrings(TEXTS, 400))
    assert results[queries.repeated_passages] == [
        (doc_id, *counts, sha256(deduped)) for doc_id, (*counts, deduped) in expected
    ]


@pytest.mark.parametrize(
    ("query", "folds", "held_out", "positives"),
    [
        (queries.quality_scores, 4, 2, set(range(200)).difference(JUNK)),
        (queries.toxicity_scores, 5, 0, set(TOXIC)),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_predicts_held_out_fold_correctly(
    results, query, folds, held_out, positives
):
    assert [row.held_out for row in results[query]] == [
        fold(doc_id, folds) == held_out for doc_id, _ in ROWS
    ]
    assert all(
        row.predicted == (row.doc_id in positives)
        for row in results[query][:200]
        if row.held_out
    )


def test_language_model_scores(results):
    expected = brute_force.unigram_scores(
        ROWS, {doc_id for doc_id, _ in ROWS if fold(doc_id, 7) == 2}
    )
    assert [row[2:6] for row in results[queries.language_model_scores]] == list(
        map(pytest.approx, expected.values())
    )


def test_near_duplicate_classes(results):
    component_ids = brute_force.min_id_by_component(
        dict(ROWS), brute_force.jaccard_edges(ROWS, 5, 75)
    )
    expected = [
        (doc_id, len(brute_force.shingles(text, 5)), component_ids[doc_id])
        for doc_id, text in ROWS
    ]
    assert results[queries.near_duplicate_classes] == expected


def test_benchmark_contamination(results):
    assert results[queries.benchmark_contamination] == [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            doc_id == 4,
        )
        for doc_id, (n_words, n_matched, item_ids) in enumerate(
            brute_force.contamination(TEXTS, ITEMS, 13)
        )
    ]


def test_packed_sequences(results):
    tokenizer = Tokenizer.from_file(queries.default_vocabulary().path)
    pieces = results[queries.packed_sequences]
    expected_lengths = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for text in TEXTS
    ]
    assert [piece.length for piece in pieces] == expected_lengths
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values())
        <= 2048
        < sum(sorted(sequence_lengths.values())[:2])
    )


def test_page_texts(results):
    assert results[queries.page_texts] == [(1, "u", "b < c", 5)]


def test_embedding_duplicates(results):
    expected = [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False), (4, 0, 4, True)]
    assert results[queries.embedding_duplicates] == expected
