"""Tests for benchmark decontamination against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, get_final_plan, texts
from tests.llm import brute_force
from tests.llm.inputs import EDGE_CASE_TEXTS, documents, generate_text, table
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_passages,
)


def benchmark(spark, *items):
    return table(spark, "item_id long, text string", items)


@pytest.mark.parametrize(
    "max_bytes",
    [decontamination.MAX_BROADCAST_BYTES, 150],
    ids=["one part", "several parts"],
)
def test_contamination_matches_brute_force_including_edge_cases(spark, max_bytes):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, rng.randint(2, 12), vocabulary=4))
        for item_id in range(5, 17)
    ]
    items += [
        (None, "x"),
        (5, "NUL inside"),
        items[3],
        (20, None),
        (21, "?!"),
        (22, "É é"),
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, size, 4).upper() for size in [*range(40), 30_000]),
            ]
        )
    )
    rows += [rows[20], (None, rows[30][1])]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, *items),
        5,
        max_broadcast_bytes=max_bytes,
    )
    expected = brute_force.contamination([text for _, text in rows], items, 5)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "items").collect(),
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)],
    )


def test_drops_documents_at_five_percent_threshold_in_one_pass_without_shuffle(spark):
    docs_df = documents(
        spark,
        [
            (1, "Secret answer " + "w " * 38),
            (2, "secret-answer " + "w " * 39),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, (1, "secret, ANSWER!")))
    assert clean_df.dtypes == docs_df.dtypes
    assert texts(clean_df, "doc_id") == [(2,), (3,)]
    plan = get_final_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_removes_passages_from_first_to_last_matched_word(spark):
    docs_df = documents(
        spark, [(1, "Ünd: One two,\nthree four; but one two."), (2, None), (3, "clean")]
    )
    clean_df = remove_benchmark_passages(
        docs_df, benchmark(spark, (1, "one two three four")), window_words=3
    )
    assert texts(clean_df, "doc_id", "text") == [
        (1, "Ünd: ; but one two."),
        (2, None),
        (3, "clean"),
    ]


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(1))
    window_index = decontamination._WindowIndex([("1", "one two")], 13)
    words = decontamination._words(pa.array(["two one", "one two"]))
    assert [text_index for text_index, *_ in window_index.occurrences(words)] == [1]


def test_handles_empty_tables(spark, no_documents):
    assert find_contamination(no_documents, benchmark(spark, (1, "a"))).collect() == []
    assert find_contamination(
        documents(spark, [(1, "a")]), benchmark(spark)
    ).collect() == [(1, 1, 0, [], [], False)]
