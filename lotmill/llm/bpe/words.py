"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is a contraction such as `'ll`; a run of letters, digits or other symbols, with an optional
leading space; a run of whitespace; or a special token.
"""

import re
import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotmill.llm.support import ragged

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


@cache
def _build_char_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1)
    code_points[0xD800:0xE000] = 0
    characters = ragged.from_code_points(code_points, np.arange(len(code_points) + 1))
    char_classes = np.full(len(code_points), _SIGN, np.uint8)
    char_classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = _LETTER
    char_classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        _NUMBER
    )
    char_classes[_WHITE_SPACE] = _SPACE
    return char_classes


def split_words(
    texts: pa.Array, special_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning all words as bytes and the offset of each text's first word."""
    code_points, offsets = ragged.code_points(texts)
    special_spans = _find_special_tokens(texts, offsets, special_tokens)
    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True

    char_classes = _build_char_classes()[code_points]
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    is_word_start[:-2] |= is_last_space
    is_word_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for step, letter in enumerate(suffix, 1):
            positions = positions[~is_hard_boundary[positions + step]]
            positions = positions[code_points[positions + step] == ord(letter)]
        is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    is_word_start[
        ragged.concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False

    data, byte_offsets = ragged.unpack_strings(texts)
    is_word_start_byte = np.zeros(len(data) + 1, bool)
    is_word_start_byte[np.append((data & 0xC0) != 0x80, True)] = is_word_start
    word_offsets = np.flatnonzero(is_word_start_byte)
    return ragged.pack_binary(data, word_offsets), np.searchsorted(
        word_offsets, byte_offsets
    )


def _find_special_tokens(
    texts: pa.Array, offsets: np.ndarray, special_tokens: Iterable[str]
) -> np.ndarray:
    """Return the (start, end) span of each special token, as code point offsets into the concatenated texts."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    has_special = np.zeros(len(texts), bool)
    for token in longest_first:
        has_special |= (
            pc.match_substring(texts, token)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
    pattern = re.compile("|".join(map(re.escape, longest_first)))
    spans = [
        offsets[row] + m.span()
        for row in np.flatnonzero(has_special)
        for m in pattern.finditer(texts[row].as_py())
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
