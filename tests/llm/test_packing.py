"""Tests for tokenisation and packing: lossless round trips and gains from the genetic algorithm."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.inputs import EDGE_CASE_TEXTS, documents, generate_text
from tillhouse.llm import packing, tokens
from tillhouse.llm.genetic import Island
from tillhouse.llm.queries import default_vocabulary


def generate_triplet_sizes(rng, n_bins):
    """Generate size triplets that exactly fill ``n_bins`` bins of 1,000, an optimum that best-fit decreasing misses."""
    first_sizes = rng.integers(380, 490, n_bins)
    second_sizes = rng.integers(251, 260, n_bins)
    return np.sort(
        np.concatenate([first_sizes, second_sizes, 1_000 - first_sizes - second_sizes])
    )


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_match_tokenizer_despite_cache_collisions(
    monkeypatch, name, word_by_word
):
    monkeypatch.setattr(tokens, "_MEMORY_SLOTS", 7)
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 30_000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(1)
    encoder = tokens._LazyTokenizer(tokenizer.to_str(), word_by_word)
    fragments = [
        *"aAéΣ12 \t\n\x0b\x0c\x1c .'s\U0001f375",
        " the",
        "n. ",
        "N, ",
        "<|endoftext|>",
    ]
    for _ in range(5):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=40)) for _ in range(40)),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, sizes = encoder.encode(pa.array(texts))
        assert (ids.tolist(), sizes.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_evolution_beats_best_fit_decreasing_within_bin_capacity():
    rng = np.random.default_rng(2)
    sizes = generate_triplet_sizes(rng, 100)
    island = Island(sizes, 1_000, rng)
    initial_population = island.founders(4)
    survivors = island.evolve(initial_population, survivors=4, children=100)
    assert (
        island.cost(initial_population[0])[0] >= 110
        and island.cost(survivors[0])[0] <= 103
    )
    for bins in (*survivors, island.cross(initial_population[0], survivors[0])):
        assert (
            0 < np.bincount(bins, sizes).min()
            and np.bincount(bins, sizes).max() <= 1_000
        )


def test_best_packing_migrates_to_next_island():
    sizes = generate_triplet_sizes(np.random.default_rng(3), 20)
    population = pa.table(
        {"pool": [0], "island": [2], "sizes": [sizes], "bins": [None]}
    )
    evolved = packing._evolve_epoch(
        1_000, packing.EvolutionConfig(islands=3), 0, population
    )
    assert evolved["island"][-1] == 0 and set(evolved["island"][:-1]) == {2}
    assert evolved["n_bins"][-1] == min(evolved["n_bins"])


def test_packs_each_token_once_and_splits_only_long_documents(spark):
    rng = random.Random(4)
    vocabulary = default_vocabulary()
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(rng, 5_000)]
    rows = list(
        enumerate(texts + [generate_text(rng, rng.randrange(8)) for _ in range(200)])
    )
    rows += [rows[20], rows[20], (None, "no id")]
    config = packing.EvolutionConfig(pool_pieces=120, islands=2, epochs=2)
    packed_df = packing.pack_documents(
        documents(spark, rows), vocabulary, 64, config, with_ids=True
    )
    pieces = packed_df.collect()
    sequences = dict(
        packing.build_sequences(packed_df).select("sequence_id", "ids").collect()
    )

    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    piece_tokens = [
        sequences[row.sequence_id][row.offset :][: row.length] for row in pieces
    ]
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, *ids)
            for row, ids in zip(pieces, piece_tokens)
        )
        == expected
    )
    assert all(
        row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        for row, ids in zip(pieces, piece_tokens)
    )
    total_tokens = sum(row.length for row in pieces)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= total_tokens / 64 + 2


def test_empty_input_returns_no_rows(no_documents):
    assert packing.pack_documents(no_documents, default_vocabulary()).collect() == []
