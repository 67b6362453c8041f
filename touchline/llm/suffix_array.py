"""Task-local steps of repeat detection: split texts into segments, and scan a bucket of segments.

The anchor of a suffix is its minimizer: the fixed-length substring with the smallest hash within its
first `min_length` bytes (Roberts et al., 2004). Suffixes that share those bytes have equal anchors,
so a bucket of equal anchors holds whole subtrees of the corpus's longest common prefix (LCP) interval
tree. Adjacent suffixes usually share their anchor, and are shuffled together as one text segment.

A bucket is scanned as an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval
of suffixes with a long common prefix is a right-maximal repeat. It is a maximal repeat if it is also
left-diverse, meaning that the bytes preceding its suffixes are not all the same.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

SUFFIX_BATCH_SIZE = 1 << 15
HASH_BASE = 0x9E3779B97F4A7C15
POSITION_MASK = np.uint64(0xFFFFFFFF)

# Sentinel for the bytes preceding a set of suffixes when they differ, or when a suffix starts its segment.
LEFT_DIVERSE = -1


class Segment(NamedTuple):
    """A span of text, the offset of its anchor, and its number of occurrences in the corpus."""

    segment_id: bytes
    data: bytes
    anchor: int
    copies: int


class LcpInterval(NamedTuple):
    """The range [`first`, `end`) of a sorted list, whose entries share a prefix of `length` bytes."""

    length: int
    first: int
    end: int


class Subtree(NamedTuple):
    """Sorted suffixes, as (segment_id, start), and the maximal repeats among them, innermost first."""

    suffixes: list[tuple[bytes, int]]
    repeats: list[LcpInterval]


def iter_segment_bounds(
    data: bytes, min_length: int, anchor_length: int, width: int = 1
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, anchor) for each segment of a text. Texts shorter than `min_length` bytes have none.

    The text consists of symbols of `width` bytes. Suffixes and anchors are aligned to symbol boundaries.
    """
    symbols = np.frombuffer(data, f"<u{width}")
    window_size = min_length // width
    n_suffixes = len(symbols) - window_size + 1
    start, anchor = 0, -1
    for block_start in range(0, n_suffixes, SUFFIX_BATCH_SIZE):
        block = symbols[block_start : block_start + SUFFIX_BATCH_SIZE + window_size - 1]
        anchors = _find_anchors(block, window_size, anchor_length // width)
        boundaries = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for boundary, next_anchor in zip(
            boundaries, anchors[boundaries].tolist(), strict=True
        ):
            if block_start + next_anchor != anchor:
                if anchor >= 0:
                    yield start * width, (
                        block_start + boundary - 1 + window_size
                    ) * width, anchor * width
                start = block_start + boundary
                anchor = block_start + next_anchor
    if anchor >= 0:
        yield start * width, len(data), anchor * width


def find_maximal_repeats(
    bucket: Sequence[Segment], min_length: int
) -> Iterator[Subtree]:
    """Find all maximal repeats of at least `min_length` bytes in segments with equal anchors.

    A repeat can only start where some of the segments diverge when read backwards from the anchor,
    so only the suffixes at those distances before the anchor need to be sorted.
    """
    # A segment with multiple copies is itself a repeat; two entries are enough to detect that.
    entries = [segment for segment in bucket for _ in range(min(segment.copies, 2))]
    reversed_prefixes = sorted(
        (segment.data[: segment.anchor][::-1], segment) for segment in entries
    )
    for distance, first, end in _iter_left_diverse_intervals(
        [prefix for prefix, _ in reversed_prefixes], [LEFT_DIVERSE] * len(entries), 0
    ):
        suffixes = sorted(
            (
                data[anchor - distance :],
                prefix[distance] if distance < anchor else LEFT_DIVERSE,
                (segment_id, anchor - distance),
            )
            for prefix, (segment_id, data, anchor, _) in reversed_prefixes[first:end]
            if len(data) - anchor + distance >= min_length
        )
        if len(suffixes) > 1:
            texts, left_bytes, positions = zip(*suffixes, strict=True)
            yield Subtree(
                list(positions),
                list(_iter_left_diverse_intervals(texts, left_bytes, min_length)),
            )


def _iter_left_diverse_intervals(
    texts: Sequence[bytes], left_bytes: Sequence[int], min_length: int
) -> Iterator[LcpInterval]:
    """Traverse the LCP interval tree of sorted `texts` bottom-up, yielding the left-diverse intervals.

    Each open interval on the stack tracks the byte that precedes all its texts so far, or `LEFT_DIVERSE`.
    """
    lcp_array = [
        *(common_prefix_length(left, right) for left, right in pairwise(texts)),
        -1,
    ]
    stack = [(-1, 0, LEFT_DIVERSE)]
    for last, (lcp, left_byte) in enumerate(zip(lcp_array, left_bytes, strict=True)):
        first = last
        while stack and stack[-1][0] >= lcp:
            length, first, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else LEFT_DIVERSE
            if length > lcp and length >= min_length and left_byte == LEFT_DIVERSE:
                yield LcpInterval(length, first, last + 1)
        stack.append((lcp, first, left_byte))


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    size = min(len(left), len(right))
    differing_bits = (
        int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    ).bit_length()
    return size - (differing_bits + 7) // 8


def _find_anchors(block: np.ndarray, min_length: int, anchor_length: int) -> np.ndarray:
    """Return the anchor position for each suffix, breaking hash ties by the leftmost position."""
    powers, inverse_powers, positions = _tables(SUFFIX_BATCH_SIZE + min_length)
    prefix_sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(block * powers[1 : len(block) + 1], out=prefix_sums[1:])
    count = len(block) - anchor_length + 1
    minima = (prefix_sums[anchor_length:] - prefix_sums[:count]) * inverse_powers[
        :count
    ] & ~POSITION_MASK | positions[:count]
    n_covered = 1
    n_candidates = min_length - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return minima & POSITION_MASK


@cache
def _tables(size: int) -> tuple[np.ndarray, ...]:
    powers = (
        np.cumprod(np.full(size, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
    return *powers, np.arange(size, dtype=np.uint64)
