"""Hashing of words and word n-grams.

A word is a run of characters other than ASCII whitespace. The 64-bit hashes of two distinct words
or n-grams collide with a probability of about 1 in 10^19.
"""

from typing import NamedTuple

import numpy as np
import xxhash

from quireflow.llm.arrays import lengths_to_offsets, mix64

WORD = r"[^\x20\x09-\x0D]+"

_ODD_MULTIPLIER = 0x2545F4914F6CDD1D
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64).view(
    np.int64
)


class Words(NamedTuple):
    """Each word's hash and starting byte position, with ``offsets`` to each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split the texts that start at ``offsets`` in ``data`` into hashed words."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        _hash_spans(data, starts, ends), starts, np.searchsorted(starts, offsets)
    )


def hash_ngrams(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams in order, and each text's offset into them.

    A text with fewer than ``ngram_size`` words yields one padded n-gram, or none if it has no words.
    """
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(ngram_size - lengths, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    hashes = np.zeros(max(len(padded) - ngram_size + 1, 0), np.int64)
    for i in range(ngram_size):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[i : i + len(hashes)]

    counts = np.maximum(lengths + padding - ngram_size + 1, 0)
    offsets = lengths_to_offsets(counts)
    skipped = (lengths_to_offsets(lengths + padding) - offsets)[:-1]
    return mix64(hashes[np.arange(offsets[-1]) + np.repeat(skipped, counts)]), offsets


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans. Nearly all fit in 16 bytes and are read as one or two 64-bit integers."""
    padded = data.tobytes() + bytes(8)
    int64_view = np.ndarray(len(data), "<i8", padded, strides=(1,))
    lengths = ends - starts
    head = int64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths * _ODD_MULTIPLIER)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = mix64(
        hashes[over_8_bytes] ^ int64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = np.flatnonzero(lengths > 16)
    spans = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = hash_strings([padded[start:end] for start, end in spans])
    return hashes


def hash_strings(strings: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64).view(np.int64)
