"""Tests for the interpolated n-gram model: exact counts, probability normalisation and held-out performance."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.inputs import EDGE_CASE_TEXTS, documents, generate_text
from tillhouse.llm import ngram_counts
from tillhouse.llm.language_model import maximise_likelihood, score_documents


@pytest.mark.parametrize(
    "fan_out_bits", [ngram_counts.FAN_OUT_BITS, 2], ids=["direct", "through relays"]
)
def test_counts_and_base_scores_match_brute_force_across_blocks_and_edge_cases(
    spark, monkeypatch, fan_out_bits
):
    monkeypatch.setattr(ngram_counts, "FAN_OUT_BITS", fan_out_bits)
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 2_000)
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, 60).title() for _ in range(40)),
                generate_text(rng, 100_000),
            ]
        )
    )
    rows += [rows[10], rows[9], (None, "w1 W2")]
    expected = brute_force.unigram_scores(rows, held_out=set(range(0, 50, 3)))
    scores = score_documents(documents(spark, rows), F.col("doc_id") % 3 == 0).collect()
    assert len(scores) == len(rows)
    for row in scores:
        actual = row.n_tokens, row.n_known, row.train_tokens, row.base_score
        assert actual == pytest.approx(expected[row.doc_id], 1e-9)
        assert -math.inf < row.score < 0


def test_learns_trigram_pattern_from_training_rows_only(spark):
    rng = random.Random(2)

    def generate_pattern_text():
        numbers = rng.choices(range(11), k=2)
        while len(numbers) < 40:
            next_in_pattern = (numbers[-1] + numbers[-2] + 1) % 11
            numbers.append(
                next_in_pattern if rng.random() < 0.95 else rng.randrange(11)
            )
        return " ".join(map(str, numbers))

    rows = [(doc_id, generate_pattern_text()) for doc_id in range(300)]
    rows += [(300 + i, "these words occur in held out texts only") for i in range(50)]
    scores = (
        score_documents(documents(spark, rows), F.col("doc_id") >= 250)
        .filter("held_out")
        .collect()
    )
    pattern_rows, oov_rows = (
        [row for row in scores if (row.doc_id < 300) == in_vocab]
        for in_vocab in (True, False)
    )
    assert sum(row.score for row in pattern_rows) > 0.3 * sum(
        row.base_score for row in pattern_rows
    )
    assert all(row.n_known == 1 and row.perplexity > 20 for row in oov_rows)


def test_probabilities_of_all_texts_sum_to_one(spark):
    # The vocabulary is one word plus the end-of-text token; "z" represents all out-of-vocabulary words.
    train_rows = [
        (-1, text) for text in [""] * 400 + ["a"] * 80 + ["a a"] * 10 + ["a a a"] * 2
    ]
    held_out_rows = [
        (1, " ".join(words))
        for size in range(11)
        for words in itertools.product("az", repeat=size)
    ]
    scores_df = score_documents(
        documents(spark, train_rows + held_out_rows), F.col("doc_id") > 0
    ).filter("held_out")
    assert 0.999 < scores_df.selectExpr("sum(pow(10, score))").first()[0] <= 1


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    assert maximise_likelihood(
        components, 1e6 * components @ [0.25, 0.75]
    ) == pytest.approx([0.25, 0.75], abs=1e-3)


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(
    spark, no_documents
):
    [row] = score_documents(
        documents(spark, [(1, "a b")]), F.lit(True), order=1
    ).collect()
    assert (row.n_tokens, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_documents(no_documents, F.lit(False), order=2).collect() == []
