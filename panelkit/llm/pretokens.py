"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

This is a vectorized, byte-level equivalent of the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from panelkit.llm.batches import from_binary_array, concat_ranges, to_binary_array

_LETTER, _NUMBER, _SIGN, _SPACE, _UNSEEN = range(5)
# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Pre-tokenizer for valid UTF-8. Each special token is a single word and splits the surrounding text."""

    def __init__(self, special_tokens: Iterable[bytes] = ()):
        # With no special tokens, fall back to a byte that never occurs in UTF-8 so nothing matches.
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or rb"\xff"
        )
        self._kinds = np.empty(0, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Unicode versions disagree on what is a letter, so each character is classified once by the
        tokenizers library and cached.
        """
        if len(self._kinds) <= (max_code_point := int(code_points.max(initial=0))):
            self._kinds = np.pad(
                self._kinds,
                (0, max_code_point + 1 - len(self._kinds)),
                constant_values=_UNSEEN,
            )
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            class_matches = [
                len(pre_tokenize(example + chr(code_point))) == 1 for example in "a1!"
            ]
            self._kinds[code_point] = (_LETTER, _NUMBER, _SIGN, _SPACE)[
                [*class_matches, True].index(True)
            ]
        return self._kinds[code_points]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        lookup_table = self._kinds_of(np.arange(128)).tobytes() * 2
        char_classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
        lead_idx = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
        code_points = data[lead_idx] & (0x7F >> widths)
        for offset in (1, 2, 3):
            code_points = np.where(
                offset < widths,
                code_points << 6 | data[lead_idx + offset] & 0x3F,
                code_points,
            )
        char_classes[concat_ranges(lead_idx, widths)] = np.repeat(
            self._kinds_of(code_points), widths
        )
        return char_classes

    def _special_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        text_bounds = (
            pairwise(text_offsets.tolist()) if self._special.search(data.data) else ()
        )
        spans = [
            match.span()
            for bounds in text_bounds
            for match in self._special.finditer(data.data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as a flat array, and each text's offset into it."""
        raw, text_offsets = from_binary_array(texts)
        data = np.append(raw, np.zeros(4, np.uint8))
        special_spans = self._special_spans(raw, text_offsets)
        is_boundary = np.zeros(len(data), bool)
        is_boundary[text_offsets] = is_boundary[special_spans] = True

        char_classes = self._byte_kinds(data)
        is_start = is_boundary.copy()
        is_start[1:] |= char_classes[1:] != char_classes[:-1]
        # Split off the last character of a whitespace run; if it is a space, attach it to the next word.
        is_space = char_classes == _SPACE
        last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:])
        is_start[last_space[data[last_space] == ord(" ")] + 1] = False
        for _ in range(2):
            last_space -= data[last_space] & 0xC0 == 0x80
        is_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start)
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == letter) & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        word_offsets = np.flatnonzero(is_start[: len(raw) + 1])
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )
