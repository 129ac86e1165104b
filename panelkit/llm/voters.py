"""Weak supervision voters (labelling functions) for toxicity: built-in lexicons, mined lexicons and patterns.

A voter either flags a text as toxic or abstains. All are assumed to be noisy: ``label_model`` estimates
how accurate each is, and which are redundant with others.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from panelkit.llm.batches import (
    from_binary_array,
    segment_ids,
    segment_start_mask,
    segment_sums,
)
from panelkit.llm.words import Words, is_upper

# Common abusive English words, by category.
LEXICONS = {
    "insults": "clown cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons scumbag",
    "contempt": "brainless disgusting dumb idiotic pathetic repulsive stupid ugly useless vile worthless",
    "dehumanising": "cockroaches degenerate filth garbage parasites scum subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit cunt fuck fucker fucking motherfucker shit slut whore",
    "violence": "behead exterminate kill lynch murder slaughter strangle",
}
# Pronouns that address the reader.
SECOND_PERSON = "you your yours yourself"
# Profanity obfuscated with symbols or digits, as in "f**k" or "sh1t".
MASKED_WORD = re.compile(
    rb"(?<![a-z])(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|id[*!1]ot)"
)
_MASK_CHARS = b"*#@!1$"

# Mined lexicons hold whole words (None) or stems of the given length in bytes.
TERM_LENGTHS = (None, 4, 5, 6, 7)
# A cluster is this many lexicon hits within a window of PASSAGE_WORDS words.
CLUSTER_SIZES = (1, 2, 3)
PASSAGE_WORDS = 100
DENSITY_THRESHOLDS = (0.1, 0.2)


def word_weights(n_words: np.ndarray) -> np.ndarray:
    """Return each text's per-word weight, given that chance hits grow with the square root of text length."""
    return 1 / np.sqrt(n_words + 20.0)


def is_consecutive_repeat(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the words that equal the previous word in the same text."""
    return ~segment_start_mask(hashes, segment_ids(counts))


def _hash_words(words: str) -> np.ndarray:
    return Words.of(pa.array([words])).hashes()


@dataclass(frozen=True)
class Voters:
    """A set of toxicity voters. ``lexicons`` maps each lexicon name to its term length and term hashes."""

    lexicons: dict[str, tuple[int | None, np.ndarray]]

    @classmethod
    def built_in(cls) -> Voters:
        return cls(
            {name: (None, _hash_words(words)) for name, words in LEXICONS.items()}
        )

    def hits(self, words: Words) -> dict[str, np.ndarray]:
        """Return the indices of the words matching each lexicon. Mined lexicons ignore consecutive repeats."""
        hits, word_hashes = {}, words.hashes()
        for length in {length for length, _ in self.lexicons.values()}:
            lexicons = {
                name: terms
                for name, (term_length, terms) in self.lexicons.items()
                if term_length == length
            }
            hashes = words.hashes(length) if length else word_hashes
            hit_idx = np.flatnonzero(
                pd.Index(hashes).isin(np.concatenate(list(lexicons.values())))
            )
            hits |= {
                name: hit_idx[np.isin(hashes[hit_idx], terms)]
                for name, terms in lexicons.items()
            }
        is_repeat = is_consecutive_repeat(word_hashes, words.counts)
        return {
            name: hits[name] if name in LEXICONS else hits[name][~is_repeat[hits[name]]]
            for name in self.lexicons
        }

    def votes(self, texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
        """Return each voter's mask of toxic texts. ``words`` must be ``texts`` tokenized without punctuation."""
        data = from_binary_array(texts)[0]
        text_idx = segment_ids(words.counts)
        hits = Voters(
            {**self.lexicons, "you": (None, _hash_words(SECOND_PERSON))}
        ).hits(words)
        pronoun_idx = hits.pop("you")
        hit_idx = np.unique(np.concatenate(list(hits.values())))
        hits["addressed"] = np.concatenate(
            [
                hit_idx[
                    np.isin(hit_idx - gap, pronoun_idx)
                    & (hit_idx - gap >= words.offsets[text_idx[hit_idx]])
                ]
                for gap in (1, 2, 3)
            ]
        )
        ends = words.starts[hit_idx] + words.lengths[hit_idx]
        has_exclamation = (words.lowered[ends] == ord("!")) & (
            ends < words.text_offsets[text_idx[hit_idx] + 1]
        )
        hits["shouted"] = hit_idx[is_upper(data[ends - 1]) | has_exclamation]
        for size in CLUSTER_SIZES:
            last = hit_idx[size - 1 :]
            first = hit_idx[: len(last)]
            hits[f"cluster_of_{size}"] = last[
                (last - first < PASSAGE_WORDS) & (text_idx[first] == text_idx[last])
            ]
        votes = {
            name: np.bincount(text_idx[word_idx], minlength=len(texts)) > 0
            for name, word_idx in hits.items()
        }
        density = np.bincount(text_idx[hit_idx], minlength=len(texts)) * word_weights(
            words.counts
        )
        votes |= {
            f"density_{threshold}": density >= threshold
            for threshold in DENSITY_THRESHOLDS
        }
        votes["masked"] = segment_sums(
            np.logical_or.reduce([data == char for char in _MASK_CHARS]),
            words.text_offsets,
        )
        for i in np.flatnonzero(votes["masked"]):
            text_bytes = words.lowered[
                words.text_offsets[i] : words.text_offsets[i + 1]
            ]
            votes["masked"][i] = MASKED_WORD.search(text_bytes.data) is not None
        return votes
