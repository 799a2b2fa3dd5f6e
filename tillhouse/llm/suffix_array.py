"""Find maximal repeats in a small set of byte strings, using the LCP interval tree of an enhanced suffix array.

The terminology and bottom-up traversal follow Abouelhoda, Kurtz and Ohlebusch (2004).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for suffixes whose preceding bytes differ. Also used at the start of a string, which cannot extend left.
_LEFT_DIVERSE = -1


class Repeat(NamedTuple):
    """A repeated substring of ``length`` bytes, whose occurrences are the suffixes ranked in ``[first, end)``."""

    length: int
    first: int
    end: int


class EnhancedSuffixArray:
    """A sorted array of selected suffixes, with longest common prefix (LCP) and preceding-byte tables."""

    def __init__(self, strings: Sequence[bytes], suffixes: Iterable[tuple[int, int]]):
        """Build the array from ``suffixes``, given as (string index, byte offset) pairs."""
        ranked = sorted(
            (strings[string_idx][offset:], string_idx, offset)
            for string_idx, offset in suffixes
        )
        self.suffixes = [(string_idx, offset) for _, string_idx, offset in ranked]
        self.shared_with_next = [
            common_prefix_length(left[0], right[0]) for left, right in pairwise(ranked)
        ] + [0]
        self.preceding = [
            strings[string_idx][offset - 1] if offset else _LEFT_DIVERSE
            for string_idx, offset in self.suffixes
        ]

    def maximal_repeats(self, min_length: int) -> Iterator[Repeat]:
        """Yield repeats that cannot be extended in either direction without losing an occurrence, innermost first.

        Every LCP interval is right-maximal. It is also left-maximal if the bytes preceding its suffixes
        differ, a property that each interval propagates to its parent.
        """
        # Open intervals, outermost first: [LCP length, first rank, preceding byte shared by all suffixes so far].
        stack = [[0, 0, _LEFT_DIVERSE]]
        for rank, (preceding, lcp) in enumerate(
            zip(self.preceding, self.shared_with_next)
        ):
            first = rank
            lcp = lcp if lcp >= min_length else 0
            while lcp <= stack[-1][0]:
                innermost = stack[-1]
                if innermost[2] != preceding:
                    innermost[2] = _LEFT_DIVERSE
                if lcp == innermost[0]:
                    break
                length, first, preceding = stack.pop()
                if preceding == _LEFT_DIVERSE:
                    yield Repeat(length, first, rank + 1)
            else:
                stack.append([lcp, first, preceding])


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8
