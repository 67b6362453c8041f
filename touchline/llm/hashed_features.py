"""Feature hashing of subwords and terms over the full text, used by the classifiers."""

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

# Text is processed in blocks of this many characters, each extended to the end of its last word.
BLOCK_CHARS = 1 << 18
MAX_WORD_OVERFLOW_CHARS = 100
_BLOCK_PATTERN = re.compile(
    rf"(?s).{{1,{BLOCK_CHARS}}}\S{{0,{MAX_WORD_OVERFLOW_CHARS}}}"
)

# Odd multipliers: the polynomial hash base, and the golden ratio constant that spreads hashes across buckets.
HASH_BASE = np.uint32(0x01000193)
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

MAX_SUBWORD_LENGTH = 4
STEM_LENGTHS = range(3, 8)


def iter_subword_buckets(text: str, bits: int) -> Iterator[np.ndarray]:
    """Yield, per block, the hash buckets of all within-word character n-grams, including word boundaries."""
    for code_points in _iter_code_point_blocks(text):
        is_letter = code_points != 0
        ngram_hashes = [code_points[is_letter]]
        hashes = code_points
        within_word = is_letter[:-1] | is_letter[1:]
        for length in range(2, MAX_SUBWORD_LENGTH + 1):
            hashes = (
                hashes[:-1] * HASH_BASE
                + code_points[length - 1 :]
                + np.uint32(length << 24)
            )
            ngram_hashes.append(hashes[within_word])
            within_word = within_word[:-1] & is_letter[length - 1 : -1]
        yield _hashes_to_buckets(np.concatenate(ngram_hashes), bits)


def count_terms(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the text's words and stems, along with their term frequencies.

    Stems let inflected forms and compounds share features.
    """
    powers, inverse_powers = _hash_base_powers()
    terms = np.empty(0, np.uint32)
    counts = np.empty(0)
    for code_points in _iter_code_point_blocks(text):
        boundaries = np.flatnonzero(np.diff(code_points != 0))
        word_starts = boundaries[::2]
        word_ends = boundaries[1::2]
        prefix_sums = np.cumsum(
            code_points * powers[: len(code_points)], dtype=np.uint32
        )
        stem_idx, word_idx = np.nonzero(
            np.less.outer(STEM_LENGTHS, word_ends - word_starts)
        )
        starts = np.append(word_starts, word_starts[word_idx])
        ends = np.append(
            word_ends, word_starts[word_idx] + np.take(STEM_LENGTHS, stem_idx)
        )
        buckets, bucket_counts = np.unique_counts(
            _hashes_to_buckets(
                (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts], bits
            )
        )
        if len(terms):
            buckets, inverse_indices = np.unique_inverse(np.append(terms, buckets))
            bucket_counts = np.bincount(
                inverse_indices, np.append(counts, bucket_counts)
            )
        terms, counts = buckets, bucket_counts
    return terms.astype(np.int32), counts.astype(np.float32)


def _iter_code_point_blocks(text: str) -> Iterator[np.ndarray]:
    """Yield blocks of lowercased code points, zero-padded at both ends and with non-word characters set to zero."""
    for block in _BLOCK_PATTERN.finditer(text):
        code_points = np.frombuffer(
            f" {block[0].lower()} ".encode("utf-32-le"), np.uint32
        )
        yield code_points * _is_letter_or_mark().take(code_points)


def _hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return ((hashes ^ (hashes >> 15)) * HASH_MULTIPLIER) >> (32 - bits)


@cache
def _is_letter_or_mark() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_word_char = np.strings.isalpha(characters)
    # The combining marks that many scripts use for vowels all lie in the first two Unicode planes.
    is_word_char[
        [
            code_point
            for code_point in range(0x20000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = True
    return is_word_char


@cache
def _hash_base_powers() -> list[np.ndarray]:
    """Precompute powers of the hash base and its modular inverse, allowing for lowercasing to double a block's length."""
    factors = (HASH_BASE, pow(int(HASH_BASE), -1, 1 << 32))
    size = 2 * (BLOCK_CHARS + MAX_WORD_OVERFLOW_CHARS + 1)
    return [
        np.cumprod(np.full(size, factor, np.uint32), dtype=np.uint32)
        for factor in factors
    ]
