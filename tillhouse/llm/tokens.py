"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.tasks import to_list_array, map_chunks
from tillhouse.llm.words import (
    WHITESPACE,
    TextBuffer,
    Words,
    owners,
    positions_within_runs,
)

# Limits of each worker's token cache: the approximate maximum word count, and the size at which it is reset.
_MEMORY_SLOTS = 1 << 23
_MEMORY_BYTES = 80 << 20
_WORDS_PER_CALL = 2000

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Vocabulary:
    """The path of a ``tokenizers`` file, needed only on the driver, and the end-of-document token id.

    Set ``word_by_word`` if the tokenizer drops whitespace and never uses context across it, or between a letter and
    a following full stop or comma. A word then always has the same ids, and caching them is many times faster.
    """

    path: str
    end_id: int = 0
    word_by_word: bool = False


def tokenize_and_split(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append the end-of-document id, and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (over the ids as little-endian int32) and, if ``with_ids`` is set, ``ids``. Null text is treated as empty.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for a token")
    encoder = _LazyTokenizer(
        Path(vocabulary.path).read_text(encoding="utf-8"), vocabulary.word_by_word
    )
    tokenize = partial(
        _tokenize_chunk,
        documents.sparkSession.sparkContext.broadcast(encoder),
        vocabulary.end_id,
        max_tokens,
    )
    return map_chunks(
        documents.select("doc_id", "text"),
        tokenize,
        PIECE_COLUMNS + ", ids array<int>" * with_ids,
        2 << 20,
    )


def _tokenize_chunk(
    encoder: Broadcast, end_id: int, max_tokens: int, chunk: pa.RecordBatch
) -> Iterator[dict]:
    ids, token_counts = encoder.value.encode(chunk["text"])
    ids, token_counts = (
        np.insert(ids, np.cumsum(token_counts), end_id).astype("<i4"),
        token_counts + 1,
    )
    piece_counts = -(-token_counts // max_tokens)
    doc_idx = owners(piece_counts)
    piece_idx = positions_within_runs(piece_counts)
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * max_tokens, max_tokens)
    yield {
        "doc_id": chunk["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": piece_idx * max_tokens,
        "length": lengths,
        "ids_crc32": [
            zlib.crc32(piece_tokens)
            for piece_tokens in np.split(ids, np.cumsum(lengths[:-1]))
        ],
        "ids": to_list_array(ids, lengths),
    }


class _LazyTokenizer:
    """A tokenizer that is loaded on first use. When broadcast, it is reused across a worker's tasks in a job."""

    def __init__(self, definition: str, word_by_word: bool):
        self._definition = definition
        self._word_by_word = word_by_word
        self._tokenizer: Tokenizer | None = None
        self._memory: _WordTokenCache | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self._definition)
        if not self._word_by_word:
            encoded = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return _flatten_token_ids(pa.array(encoded, pa.list_(pa.int32())))
        if self._memory is None or self._memory.is_full():
            self._memory = _WordTokenCache(self._tokenizer)
        words = _split_trailing_punctuation(TextBuffer(texts).split(WHITESPACE))
        ids, token_counts = _flatten_token_ids(self._memory.ids_of(words))
        return ids, np.bincount(words.owners, token_counts, len(texts)).astype(np.int64)


class _WordTokenCache:
    """A direct-mapped cache of token ids per word. Lookups compare the full word to detect hash collisions."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._entry_of_slot = np.zeros(_MEMORY_SLOTS, np.int32)
        # Empty slots point to entry 0, a sentinel that never matches a word.
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def is_full(self) -> bool:
        return self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES

    def ids_of(self, words: Words) -> pa.ListArray:
        word_strings = words.strings()
        slots = (words.hashes() % np.uint64(_MEMORY_SLOTS)).view(np.int64)
        entries = self._entry_of_slot[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), word_strings))
        if len(misses):
            new_words = word_strings.take(misses).dictionary_encode()
            entries[misses] = len(self._words) + new_words.indices.to_numpy()
            self._entry_of_slot[slots[misses]] = entries[misses]
            starts = range(0, len(new_words.dictionary), _WORDS_PER_CALL)
            encoded = [
                self._encode(
                    new_words.dictionary.slice(start, _WORDS_PER_CALL).to_pylist()
                )
                for start in starts
            ]
            self._words = pa.concat_arrays([self._words, new_words.dictionary])
            self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(entries)

    def _encode(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, np.int32), token_counts)


def _split_trailing_punctuation(words: Words) -> Words:
    """Split off a trailing full stop or comma that follows a letter, to reduce the number of distinct words."""
    word_idx = np.flatnonzero(words.texts.marks(b".,")[words.ends - 1])
    word_idx = word_idx[
        words.texts.marks(string.ascii_letters.encode())[words.ends[word_idx] - 2]
    ]
    split_offsets = words.ends[word_idx] - 1
    return Words(
        words.texts,
        np.insert(words.starts, word_idx + 1, split_offsets),
        np.insert(words.ends, word_idx, split_offsets),
    )


def _flatten_token_ids(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy().astype(
        np.int64
    )
