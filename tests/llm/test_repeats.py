"""Tests for repeated passage detection against a brute-force reference."""

import random
from collections import defaultdict

import pytest

from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tillhouse.llm import repeats
from tillhouse.llm.suffix_array import EnhancedSuffixArray
from tillhouse.sources.scratch import Workspace


def assert_matches_brute_force(spark, rows, min_length):
    actual = repeats.remove_repeats(documents(spark, rows), min_length).collect()
    expected = brute_force.remove_repeated_substrings(
        [text for _, text in rows], min_length
    )
    assert_rows_equal(
        [
            (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
            for row in actual
        ],
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)],
    )


@pytest.mark.parametrize("min_length", [1, 3])
def test_maximal_repeats_and_occurrences_match_brute_force(min_length):
    rng = random.Random(min_length)
    for _ in range(60):
        strings = [bytes(rng.choices(b"ab", k=rng.randrange(14))) for _ in range(3)]
        index = EnhancedSuffixArray(
            strings,
            [
                (i, offset)
                for i, text in enumerate(strings)
                for offset in range(len(text))
            ],
        )
        actual = [
            (length, index.suffixes[start:end])
            for length, start, end in index.maximal_repeats(min_length)
        ]
        groups = {
            strings[positions[0][0]][positions[0][1] :][:length]: set(positions)
            for length, positions in actual
        }
        assert len(groups) == len(actual)
        assert groups == brute_force.maximal_repeats(strings, min_length)


def test_handles_duplicates_boundary_lengths_edge_cases_and_long_text(spark):
    rng = random.Random(1)
    original = generate_text(rng, 400)
    long_text = generate_text(rng, 70_000)
    at_threshold = "é" * 100 + generate_text(rng, 99)[:200]
    below_threshold = generate_text(rng, 150)[:399]
    texts = [
        original,
        replace_random_words(rng, original, 3),
        long_text + original[500:1200] + long_text[:5000],
        "ab" * 300,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        long_text[10_000:10_300],
        long_text[10_300:10_600],
        long_text[261_900:262_400],
    ]
    duplicate = generate_text(rng, 120)
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            (50, duplicate),
            (50, duplicate),
            (50, "y"),
            (None, original),
        ],
        400,
    )


def test_splitting_hot_anchors_into_single_windows_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_STRETCHES", 2)
    rng = random.Random(2)

    def generate_noise(size):
        return "".join(rng.choices("ab", k=size))

    passage = generate_noise(45)
    texts = [
        generate_noise(40) + passage[rng.randrange(20) :] + generate_noise(40)
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, texts[0], "a" * 33, "b" * 32])), 32
    )


def test_hot_segment_emits_one_range_per_containing_text(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_STRETCHES", 2)
    rng = random.Random(4)
    original = generate_text(rng, 120)
    similar_texts = [original] * 20 + [
        replace_random_words(rng, original, 2) for _ in range(20)
    ]
    anchor_sizes = repeats._anchor_sizes(100)
    n_segments = sum(
        len(repeats._segment_text(text.encode(), 100, anchor_sizes[0])[0])
        for text in similar_texts
    )
    with Workspace(spark, "test") as workspace:
        texts_df = repeats._prepare_texts(
            documents(spark, list(enumerate(similar_texts)))
        )
        assert (
            0
            < repeats._find_repeats(
                texts_df, 100, anchor_sizes, repeats._report_coverage, workspace
            ).count()
            <= n_segments
        )


def test_span_can_end_inside_multibyte_character(spark):
    assert_matches_brute_force(spark, [(1, "èabcé."), (2, "¨abcè!")], 4)


def test_repeat_group_lists_all_occurrences_of_full_passage(spark):
    rng = random.Random(3)
    passage_a = generate_text(rng, 300)
    passage_b = generate_text(rng, 60)
    rows = [
        (1, f"<{passage_a}>{passage_b}!"),
        (2, f"[[{passage_a}]({passage_a})"),
        (3, passage_b),
        (4, generate_text(rng, 300)),
    ]
    groups = defaultdict(list)
    for group_id, *occurrence in repeats.repeat_groups(
        documents(spark, rows), 50
    ).collect():
        groups[group_id].append(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == [
        [
            (1, 1, len(passage_a)),
            (2, 2, len(passage_a)),
            (2, len(passage_a) + 4, len(passage_a)),
        ],
        [(1, len(passage_a) + 2, len(passage_b)), (3, 0, len(passage_b))],
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert repeats.remove_repeats(no_documents).collect() == []
