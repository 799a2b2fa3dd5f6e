"""Brute-force reference implementations for validating the corpus operators on small inputs."""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def min_id_by_component(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def remove_repeated_substrings(
    texts: list[str | None], length: int
) -> list[tuple[int, int, int, bytes]]:
    """Return (byte count, removed byte count, removed span count, remaining bytes) for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[pos : pos + length]
        for text in encoded
        for pos in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                len(text),
                len(text) - len(remaining),
                len(re.findall(b"x+", removal_mask)),
                remaining,
            )
        )
    return results


def maximal_repeats(
    strings: list[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    occurrences_by_substring = defaultdict(set)
    for text_index, text in enumerate(strings):
        for start, end in combinations(range(len(text) + 1), 2):
            occurrences_by_substring[text[start:end]].add((text_index, start))

    def is_diverse(neighbours: list[bytes]) -> bool:
        return b"" in neighbours or len(set(neighbours)) > 1

    return {
        repeat: occurrences
        for repeat, occurrences in occurrences_by_substring.items()
        if len(repeat) >= min_length
        and len(occurrences) > 1
        and is_diverse(
            [strings[text_index][:pos][-1:] for text_index, pos in occurrences]
        )
        and is_diverse(
            [
                strings[text_index][pos + len(repeat) :][:1]
                for text_index, pos in occurrences
            ]
        )
    }


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    return (
        {
            tuple(tokens[pos : pos + size])
            for pos in range(max(len(tokens) - size, 0) + 1)
        }
        if tokens
        else set()
    )


def jaccard_edges(
    documents: list[tuple], shingle_size: int, threshold_pct: int
) -> set[tuple[int, int]]:
    shingle_sets = sorted(
        (doc_id, shingles(text, shingle_size)) for doc_id, text in documents
    )
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    }


def unigram_scores(
    documents: list[tuple], held_out: set[int]
) -> dict[int, tuple[int, int, int, float]]:
    """Map each ID to (token count, known token count, training token count, add-one smoothed log-probability)."""
    tokenised_docs = [(doc_id, [*words(text), None]) for doc_id, text in documents]
    counts = Counter(
        token
        for doc_id, tokens in tokenised_docs
        if doc_id not in held_out
        for token in tokens
    )
    total = counts.total()
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenised_docs
    }


def contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple[int, int, list[str]]]:
    """Return (word count, matched word count, matching benchmark item IDs) for each text."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = words(text, pattern)
        for pos in range(max(len(tokens) - ngram_size, 0) + bool(tokens)):
            item_ids_by_ngram[tuple(tokens[pos : pos + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for text in texts:
        tokens = words(text, pattern)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for pos in range(len(tokens) - length + 1):
                if (ngram := tuple(tokens[pos : pos + length])) in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results
