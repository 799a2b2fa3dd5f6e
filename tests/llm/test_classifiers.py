"""Tests for the quality and toxicity classifiers, evaluated on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import texts
from tests.llm.inputs import EDGE_CASE_TEXTS, documents, generate_text, table
from tillhouse.llm import quality, toxicity
from tillhouse.llm.boosting import BoostingConfig, fit_forest, sigmoid
from tillhouse.llm.documents import labelled_sample

# Synthetic placeholders for insults.
INSULTS = ["Grubnik", "snorfle", "blätz"]


def labels(spark, rows):
    return table(
        spark,
        "doc_id long, quality int, toxic int",
        [(doc_id, label, label) for doc_id, label in rows],
    )


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(3_000, 3))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(int)
    forest = fit_forest(
        features[:2_000], targets[:2_000], BoostingConfig(trees=30, feature_share=1)
    )
    scores = forest.predict(features[2_000:])
    assert ((scores > 0.5) == targets[2_000:]).mean() > 0.97

    def get_leaf_value(row, node):
        if forest.left[node] == node:
            return forest.value[node]
        return get_leaf_value(
            row,
            forest.left[node] + (row[forest.feature[node]] > forest.threshold[node]),
        )

    logits = [
        forest.prior + sum(get_leaf_value(row, root) for root in forest.roots)
        for row in features[2_000:2_020]
    ]
    assert sigmoid(np.array(logits)) == pytest.approx(scores[:20])


def test_document_statistics_for_short_and_null_text():
    statistics = quality.document_statistics(pa.array(["Go on.\nGo on.\n# 12", None]))
    expected = {
        "bytes": 18,
        "words": 6,
        "lines": 3,
        "digit_share": 2 / 18,
        "capitalised_share": 2 / 6,
    }
    expected |= {
        "repeated_word_share": 2 / 6,
        "repeated_line_share": 1 / 3,
        "bullet_line_share": 1 / 3,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert all(values[1] == 0 for values in statistics.values())


def test_labelled_sample_respects_limit_and_skips_invalid_or_unmatched_labels(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(300)])
    dirty_labels_df = labels(
        spark, [(0, None), (1, 0), (1, 1), (2, 7), (None, 1), (3, 1), (3, 1), (999, 1)]
    )
    assert texts(
        labelled_sample(docs_df, dirty_labels_df, "quality", 10), "doc_id", "label"
    ) == [(3, 1)]
    assert (
        labelled_sample(
            docs_df, labels(spark, [(doc_id, 1) for doc_id in range(900)]), "toxic", 10
        ).count()
        == 10
    )


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    rng = random.Random(2)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: f"{text[:40]}\n" * 20,
    ]
    clean_texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(400)]
    rows = [
        (n, rng.choice(corruptions)(text) if n % 4 == 0 else text)
        for n, text in enumerate(clean_texts)
    ]
    docs_df = documents(spark, [*rows, rows[1]])
    model = quality.fit_quality_model(
        docs_df, labels(spark, [(n, int(n % 4 > 0)) for n in range(300)])
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert texts(filtered_df.filter("doc_id >= 300"), "doc_id") == [
        (n,) for n in range(300, 400) if n % 4
    ]

    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 200_000), "y" * 1_000_000]),
        (None, ""),
        (None, ""),
    ]
    scores = [
        score
        for _, score in texts(
            quality.score_quality(documents(spark, edge_cases), model)
        )
    ]
    assert (
        len(scores) == len(edge_cases)
        and all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
    )


def test_learns_toxic_sentences_from_document_labels_regardless_of_text_length(spark):
    rng = random.Random(3)

    def make_text(is_toxic):
        middle = f". You {rng.choice(INSULTS)} w1! " if is_toxic else ". You w2 w1! "
        return (
            generate_text(rng, rng.randint(20, 150)) + middle + generate_text(rng, 30)
        )

    rows = [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(400)]
    noisy_labels = [
        (doc_id, int(doc_id % 5 == 0) ^ (doc_id in (5, 7, 11))) for doc_id in range(300)
    ]
    model = toxicity.fit_toxicity_model(
        documents(spark, [*rows, rows[0], (1, None)]), labels(spark, noisy_labels)
    )

    long_text = generate_text(rng, 20_000)
    edge_cases = [(500, long_text), (501, f"{long_text}\nÉh, Grubnik!? Fine.")]
    edge_cases += [*enumerate(EDGE_CASE_TEXTS, start=600), (None, ""), (None, "")]
    scored_rows = toxicity.score_toxicity(
        documents(spark, rows[300:] + edge_cases), model
    ).collect()
    assert len(scored_rows) == 100 + len(edge_cases) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {
        *range(300, 400, 5),
        501,
    }
    assert all(len(row.offending) == (row.score >= 0.5) for row in scored_rows)
    [span] = next(row.offending for row in scored_rows if row.doc_id == 501)
    assert (
        span.text
        == "Éh, Grubnik!?"
        == edge_cases[1][1].encode()[span.start : span.end].decode()
    )


def test_models_without_labels_predict_neutral_quality_and_low_toxicity(
    spark, no_documents
):
    docs_df = documents(spark, [(1, "Some text.")])
    no_labels = labels(spark, [])
    forest = quality.fit_quality_model(no_documents, no_labels)
    model = toxicity.fit_toxicity_model(no_documents, no_labels)
    assert quality.score_quality(docs_df, forest).first().score == pytest.approx(0.5)
    assert toxicity.score_toxicity(docs_df, model).first().score < 0.05
    assert quality.score_quality(no_documents, forest).collect() == []
    assert toxicity.score_toxicity(no_documents, model).collect() == []
