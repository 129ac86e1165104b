"""A byte-level BPE vocabulary, with exact merging and decoding."""

from __future__ import annotations

import heapq
import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from panelkit.llm.batches import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)

# Bytes that map to themselves in a vocabulary file; the rest map to code points starting at 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {
    256 + n: byte for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# Merging is vectorised across words, one merge per word per pass. Above this length, a per-word heap is faster.
_MAX_VECTORISED_WORD_LENGTH = 64


def gather_by_word(
    chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], n_words: int
) -> pa.ListArray:
    """Concatenate chunks of (word indices, id counts, ids) into one list per word, preserving chunk order."""
    counts = np.zeros(n_words, np.int64)
    for word_idx, lengths, _ in chunks:
        counts[word_idx] += lengths
    offsets = lengths_to_offsets(counts)
    ids = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1].copy()
    for word_idx, lengths, values in chunks:
        ids[concat_ranges(write_offsets[word_idx], lengths)] = values
        write_offsets[word_idx] += lengths
    return to_list_array(ids, offsets)


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, dropout or affixes."
        )


class Vocabulary:
    """Tokens and merge rules parsed from the JSON format of the ``tokenizers`` library."""

    def __init__(self, text: str):
        spec = json.loads(text)
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        bytes_to_id = {
            token.translate(_BYTE_OF).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        self.special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: token
            for token, token_id in [*bytes_to_id.items(), *self.special.items()]
        }
        self._tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )
        self._byte_ids = np.array([bytes_to_id[bytes([byte])] for byte in range(256)])
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merge rules if the pair has no rule."""
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        symbols = self._byte_ids[word].tolist()
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = []

        def push_pair(pos: int) -> None:
            if (
                pos >= 0
                and next_pos[pos] < len(word)
                and (pair := symbols[pos] << 32 | symbols[next_pos[pos]]) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(len(word)):
            push_pair(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if (
                symbols[pos] >= 0
                and right < len(word)
                and pair == symbols[pos] << 32 | symbols[right]
            ):
                symbols[pos], symbols[right] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return np.array([symbol for symbol in symbols if symbol >= 0])

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids by merging its lowest-ranked pair, leftmost first, until no merge applies."""
        data, offsets = from_binary_array(words)
        lengths, chunks = np.diff(offsets), []
        needs_bpe = lengths > 0
        for token, token_id in self.special.items():
            for word_idx in np.flatnonzero(
                pc.equal(words, token).to_numpy(zero_copy_only=False)
            ):
                chunks.append(([word_idx], np.array([1]), [token_id]))
                needs_bpe[word_idx] = False
        for word_idx in np.flatnonzero(
            needs_bpe & (lengths > _MAX_VECTORISED_WORD_LENGTH)
        ):
            ids = self._merge_long(data[offsets[word_idx] : offsets[word_idx + 1]])
            chunks.append(([word_idx], np.array([len(ids)]), ids))
        active = np.flatnonzero(needs_bpe & (lengths <= _MAX_VECTORISED_WORD_LENGTH))
        lengths = lengths[active]
        symbols = self._byte_ids[data[concat_ranges(offsets[active], lengths)]]
        while len(active):
            bounds = lengths_to_offsets(lengths)
            ranks = self._ranks(symbols, np.roll(symbols, -1))
            ranks[bounds[1:] - 1] = len(self._pairs)
            rank, pos = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1]),
                2**32,
            )
            can_merge = rank < len(self._pairs)
            keep_mask = np.repeat(can_merge, lengths)
            chunks.append(
                (active[~can_merge], lengths[~can_merge], symbols[~keep_mask])
            )
            symbols[pos[can_merge]], keep_mask[pos[can_merge] + 1] = (
                self._merged[rank[can_merge]],
                False,
            )
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            symbols = symbols[keep_mask]
        return gather_by_word(chunks, len(words))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, lengths = from_list_array(id_lists)
        in_range = (ids >= 0) & (ids < len(self._tokens))
        data, offsets = from_binary_array(
            self._tokens.take(
                np.where(in_range, ids, len(self._tokens) - 1).astype(np.int32)
            )
        )
        texts = to_binary_array(data, offsets[lengths_to_offsets(lengths)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
