"""Vectorised word splitting and hashing, operating directly on Arrow's UTF-8 buffer.

All separators are ASCII bytes, so a split never falls inside a multi-byte character.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer:
    """Texts concatenated into one buffer, each terminated by a line feed. Null is treated as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        """Build the buffer. ``lower`` lowercases ASCII letters only."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
        content = terminated.buffers()[2][: offsets[-1]].to_pybytes()
        self.content = content.lower() if lower else content
        self.offsets = offsets.astype(np.int64)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def marks(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.content.translate(bytes(code in byte_values for code in range(256))),
            np.bool_,
        )

    def split(self, separators: bytes) -> "Words":
        """Split into non-empty words on any of the ``separators``, which must include the line feed."""
        boundaries = np.flatnonzero(np.diff(self.marks(separators), prepend=True))
        return Words(self, boundaries[0::2].copy(), boundaries[1::2].copy())


@dataclass
class Words:
    """Words stored as ordered byte ranges into ``texts``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The starting word index of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.counts)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.content)
        ).astype(np.int32)
        with_gaps = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries),
            pa.py_buffer(self.texts.content),
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        sizes = self.ends - self.starts
        content = self.texts.content
        uint64_view = np.ndarray(len(content), "<u8", content + bytes(7), strides=(1,))
        sums = mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

        long_word_idx = np.flatnonzero(sizes > 8)
        if len(long_word_idx):
            extra_blocks = (sizes[long_word_idx] - 1) // 8
            word_idx = np.repeat(long_word_idx, extra_blocks)
            offsets = 8 * (positions_within_runs(extra_blocks) + 1)
            values = (
                uint64_view[self.starts[word_idx] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
            )
            sums[long_word_idx] += np.add.reduceat(
                extend_hashes(offsets.astype(np.uint64), values),
                np.cumsum(extra_blocks) - extra_blocks,
            )
        return extend_hashes(sizes.astype(np.uint64), sums)


class HashSet:
    """Sorted 64-bit hashes, with a prefilter on their leading bits that rejects most non-members in one lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        bits = min(max(len(sorted_hashes).bit_length() + 5, 16), 25)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, np.bool_)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are in the set, and the first position of each in the set."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.searchsorted(self.hashes, hashes[candidates])
        is_match = self.hashes.take(positions, mode="clip") == hashes[candidates]
        return candidates[is_match], positions[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    return mix64(hashes * _GOLDEN_RATIO_64 + next_values)


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the sizes of consecutive runs."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
