"""Split texts into pre-tokens for byte-pair encoding.

The standard pattern splits wherever the character class changes, with two exceptions, so it is vectorised over the
whole batch. Any other pattern falls back to regex matching on each text.

Letters and digits follow Unicode 16 to match tiktoken. Characters added in later versions are treated as punctuation.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from parcelwise.llm.arrays import sizes_to_offsets
from parcelwise.llm.texts import Texts

# The standard split pattern for byte-level BPE vocabularies, and the contraction suffixes it recognises.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Code points that the `regex` package classifies as letters or digits but that are not in Unicode 16.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_NEWER_UNICODE_PATTERN = (
    "["
    + "".join(
        "-".join(chr(int(code, 16)) for code in span.split("-"))
        for span in NEWER_UNICODE_RANGES
    )
    + "]"
)
_OTHER, _LETTER, _DIGIT, _WHITE = range(4)


class PreTokenizer:
    """Splits texts into the matches of a pattern. Invalid UTF-8 bytes are replaced with U+FFFD."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._kinds = _build_character_classes() if pattern == SPLIT_PATTERN else None

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's pre-tokens as a list of byte strings. A null text yields an empty list."""
        strings = [
            data.decode(errors="replace") for data in texts.fill_null(b"").to_pylist()
        ]
        if self._kinds is None:
            return pa.array(list(map(self._matches, strings)), pa.list_(pa.binary()))
        joined = "".join(strings)
        text_offsets = sizes_to_offsets(list(map(len, strings)))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        data = np.frombuffer(joined.encode(), np.uint8)
        boundaries = _find_token_boundaries(
            code_points, self._kinds.take(code_points), text_offsets
        )
        byte_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
        pre_tokens = Texts(data, byte_offsets[boundaries]).to_arrow()
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets).astype(np.int32), pre_tokens
        )

    def _matches(self, text: str) -> list[str]:
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                regex.sub(_NEWER_UNICODE_PATTERN, "?", text)
            )
        ]


def _build_character_classes() -> np.ndarray:
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_DIGIT, r"\p{N}"),
        (_WHITE, r"\s"),
        (_OTHER, _NEWER_UNICODE_PATTERN),
    ):
        for match in regex.finditer(f"{pattern}+", all_chars):
            char_classes[slice(*match.span())] = char_class
    return char_classes


def _find_token_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the character offset of each `SPLIT_PATTERN` match, followed by the end offset.

    Text `i` starts at `text_offsets[i]`.
    """
    is_interior = np.ones(len(code_points) + 1, bool)
    is_interior[text_offsets] = False
    is_boundary = ~is_interior
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last character of a non-trailing whitespace run. If it is a space, attach it to the next pre-token.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE) & (char_classes[1:] != _WHITE) & is_interior[1:-1]
    )
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False
    # Merge an apostrophe that starts a pre-token with the contraction suffix that follows it.
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            starts = starts[is_interior[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_boundary)
