"""Vectorised word tokenization and hashing for batches of texts.

A word is a run of any bytes except ASCII whitespace (space, and tab through carriage return), with A-Z
lowercased. Hashes are 64-bit and collision-free among words of up to seven bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from panelkit.llm.batches import from_binary_array

WHITESPACE = " \t\n\x0b\x0c\r"

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# Longer words are rare and may be huge, so they are hashed individually.
_MAX_VECTORISED_WORD_LENGTH = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chain(prefix_hash: np.ndarray, next_hash: np.ndarray) -> np.ndarray:
    """Extend the hash of a sequence with an already mixed value."""
    return prefix_hash * _GOLDEN_GAMMA + next_hash


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def is_upper(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(65) < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(48) < 10


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters and all non-ASCII bytes."""
    return ((data | np.uint8(32)) - np.uint8(97) < 26) | (data > 127)


def _find_spans(
    mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values. Runs never cross text boundaries."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    starts = padded[1:] > padded[:-1]
    ends = padded[1:] < padded[:-1]
    starts[text_offsets], ends[text_offsets] = (
        padded[text_offsets + 1],
        padded[text_offsets],
    )
    return np.flatnonzero(starts), np.flatnonzero(ends)


@dataclass(frozen=True)
class Words:
    """The words of a text column. The words of text ``i`` span indices ``offsets[i]`` to ``offsets[i + 1]``."""

    lowered: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, punctuation: bool = True) -> Words:
        """Split texts into words. If ``punctuation`` is false, every non-alphanumeric ASCII byte is a delimiter."""
        data, text_offsets = from_binary_array(texts)
        # Pad the buffer so that an eight-byte read is safe at any position.
        lowered = np.zeros(len(data) + 8, np.uint8)
        np.add(
            data, is_upper(data).view(np.uint8) * np.uint8(32), out=lowered[: len(data)]
        )
        starts, ends = _find_spans(
            ~is_whitespace(data) if punctuation else is_letter(data) | is_digit(data),
            text_offsets,
        )
        return cls(
            lowered,
            text_offsets,
            starts,
            ends - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self.lowered) - 7, "<u8", self.lowered, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def spellings(self) -> np.ndarray:
        """Return a sort key below 2**63 for each word, ordering words by their leading bytes."""
        return (
            self._eight_bytes(self.starts, self.lengths).byteswap() >> np.uint64(1)
        ).view(np.int64)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_length`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        hashes = self._eight_bytes(self.starts, np.minimum(lengths, 7))
        hashes |= lengths.view(np.uint64) << np.uint64(56)
        hashes = mix64(hashes)
        active, offset = np.flatnonzero(lengths > 7), 7
        while len(active) and offset < _MAX_VECTORISED_WORD_LENGTH:
            remaining = lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ self._eight_bytes(self.starts[active] + offset, remaining)
            )
            active, offset = active[remaining > 8], offset + 8
        for word_idx, start, length in zip(
            active, self.starts[active], lengths[active]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.lowered[start : start + length]
            )
        return hashes
