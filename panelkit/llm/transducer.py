"""A minimal acyclic transducer from words to token ids, stored in one array that can be memory-mapped.

Ids are emitted as soon as the input prefix determines them (Mohri, 1997). Words with a common suffix
then pass through equivalent states, which are deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from panelkit.llm.batches import from_binary_array, lengths_to_offsets, concat_ranges
from panelkit.llm.vocabulary import gather_by_word

# An arc label is either a byte or the end-of-word marker.
_END, _LABELS = 256, 257


def compile_transducer(ids_by_word: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Compile a transducer to a flat array: start state, arc count, then the arcs' keys, targets, offsets and ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(
            entries, lambda entry: entry[0][depth] if depth < len(entry[0]) else _END
        ):
            group = list(group)
            prefix = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            arcs.append(
                (
                    label,
                    0 if label == _END else build_state(group, depth + 1, len(prefix)),
                    prefix[n_emitted:],
                )
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(
        sorted((word, tuple(ids)) for word, ids in ids_by_word.items()), 0, 0
    )
    arcs = [
        (state * _LABELS + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    # Append a sentinel arc that never matches, so binary search results stay in bounds.
    keys, targets, outputs = zip(*arcs, (len(states) * _LABELS, 0, ()))
    offsets = lengths_to_offsets([len(output) for output in outputs])
    return np.array(
        [
            start,
            len(keys),
            *keys,
            *targets,
            *offsets,
            *(token_id for output in outputs for token_id in output),
        ],
        "<i8",
    )


class Transducer:
    """A zero-copy view of a compiled array, so workers on the same machine share its memory pages."""

    def __init__(self, array: np.ndarray):
        self.start, self.n_arcs = map(int, array[:2])
        split_points = np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        self._keys, self._targets, self._offsets, self._ids = np.split(
            np.asarray(array[2:]), split_points
        )

    @classmethod
    def map_file(cls, path: str) -> Transducer:
        return cls(np.memmap(path, "<i8", "r"))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up a batch of words. Return a mask of accepted words, and token ids that are valid only for those."""
        data, offsets = from_binary_array(words)
        accepted, chunks = np.zeros(len(words), bool), []
        active = np.arange(len(words))
        state = np.full(len(words), self.start)
        for depth in count():
            if not len(active):
                return accepted, gather_by_word(chunks, len(words))
            pos = offsets[active] + depth
            has_more = pos < offsets[active + 1]
            key = state * _LABELS + _END
            key[has_more] += data[pos[has_more]].astype(np.int64) - _END
            arc = np.searchsorted(self._keys, key)
            matched = self._keys[arc] == key
            active = active[matched]
            arc = arc[matched]
            has_more = has_more[matched]
            lengths = self._offsets[arc + 1] - self._offsets[arc]
            has_output = lengths > 0
            chunks.append(
                (
                    active[has_output],
                    lengths[has_output],
                    self._ids[
                        concat_ranges(
                            self._offsets[arc[has_output]], lengths[has_output]
                        )
                    ],
                )
            )
            accepted[active[~has_more]] = True
            active = active[has_more]
            state = self._targets[arc[has_more]]
