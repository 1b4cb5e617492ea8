r"""Split texts into *pre-tokens*, the spans within which byte-level BPE applies its merges.

Boundaries match the pattern below, but are computed for a batch of texts at once by comparing the
classes of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from quireflow.llm.arrays import as_strings, flatten_strings

LETTER, NUMBER, OTHER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer(NamedTuple):
    """Pre-tokenizer defined by a run-length encoded character class table and special tokens."""

    run_starts: np.ndarray
    run_classes: np.ndarray
    specials: tuple[bytes, ...]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's dictionary index, and text offsets."""
        data, offsets = flatten_strings(texts)
        raw = data.tobytes()
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        special_spans = np.searchsorted(char_offsets, self._special_spans(raw, offsets))

        hard_breaks = np.zeros(len(chars) + 1, bool)
        hard_breaks[np.searchsorted(char_offsets, offsets)] = hard_breaks[
            special_spans
        ] = True
        boundaries = _find_boundaries(chars, self._classes(chars), hard_breaks)
        for start, end in special_spans.tolist():
            boundaries[start + 1 : end] = False

        starts = char_offsets[boundaries]
        encoded = as_strings(data, starts).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    def _classes(self, chars: np.ndarray) -> np.ndarray:
        lengths = np.diff(self.run_starts, append=0x110000)
        return np.repeat(self.run_classes, lengths)[chars]

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if any(special in raw for special in self.specials):
            longest_first = sorted(self.specials, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in pairwise(offsets.tolist()):
                spans += [match.span() for match in pattern.finditer(raw, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)


@cache
def character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return the starting code point and class of each run of same-class characters.

    Classes are derived from the ``tokenizers`` library, whose Unicode version may differ from
    Python's.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    # Only the first four Unicode planes contain letters, numbers or whitespace.
    non_ascii = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x40000)]))
    starts = [
        *range(0x80),
        *(ord(non_ascii[start]) for _, (start, _) in split(non_ascii)),
    ]

    def classify(char: str) -> int:
        examples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
        matches = (
            kind
            for kind, example in examples.items()
            if len(split(example + char)) == 1
        )
        return next(matches, SPACE)

    return np.array(starts), np.array(
        [classify(chr(start)) for start in starts], np.uint8
    )


def _find_boundaries(
    chars: np.ndarray, classes: np.ndarray, hard_breaks: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token start positions. No pre-token crosses any of ``hard_breaks``."""
    boundaries = hard_breaks.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run; a plain space joins the next pre-token.
    is_space = classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~hard_breaks[1:-1]
    boundaries[:-2] |= is_last_space
    boundaries[1:-1] &= ~(is_last_space & (chars[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((chars == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_breaks[matches + offset]]
            matches = matches[chars[matches + offset] == ord(letter)]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries
