"""Tests for task-local tokenisation, hashing, byte packing and connected-component helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm import brute_force
from tillhouse.llm.linking import label_components
from tillhouse.llm.tasks import chunk_bounds, pack_byte_planes, unpack_byte_planes
from tillhouse.llm.words import WHITESPACE, TextBuffer

fast_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)


@fast_settings
@given(some.lists(some.none() | some.text("aAé\x00 \n\x0b ", max_size=60), min_size=1))
def test_tokenisation_matches_regex_and_only_equal_words_share_a_hash(texts):
    words = TextBuffer(
        pa.array(["sliced off", *texts], pa.string())[1:], lower=True
    ).split(WHITESPACE)
    expected = [word for text in texts for word in brute_force.words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )


@fast_settings
@given(some.lists(some.integers(0, 2**64 - 1)))
def test_byte_plane_packing_round_trips(values):
    assert (
        unpack_byte_planes(pack_byte_planes(np.array(values, np.uint64))).tolist()
        == values
    )


@fast_settings
@given(some.lists(some.tuples(some.integers(0, 29), some.integers(0, 29))))
def test_labels_connected_components_with_min_node_id(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(label_components(left, right, 30))
    ) == brute_force.min_id_by_component(range(30), edges)


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["aaa", None, "b" * 50, "c", "d"])
    assert list(chunk_bounds(texts, 10)) == [slice(0, 3), slice(3, 5)]
