"""Texts as sequences of 64-bit word hashes, inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from icelane.llm.shared.arrays import lengths_to_offsets, splitmix64

# An arbitrary key that stands for whatever lies before the start of a text.
START_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, as `codes` into their `vocabulary`; `lengths` is per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split non-null texts at ASCII white space: the space, and tab to carriage return."""
        pieces = pc.ascii_split_whitespace(texts)
        encoded = pieces.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        lengths = np.diff(lengths_to_offsets(is_word)[pieces.offsets.to_numpy()])
        return cls(encoded.dictionary, codes[is_word], lengths)

    def vocabulary_hashes(self) -> np.ndarray:
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def lag_within_text(values: np.ndarray, lengths: np.ndarray, at_start) -> np.ndarray:
    """Each value's predecessor within its own text, and `at_start` for a text's first."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(lengths)[:-1][lengths > 0]] = at_start
    return shifted


def ngram_keys(words: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """A key for the `n` words that end at each position, padded at the start of a text."""
    keys = words
    for _ in range(n - 1):
        keys = splitmix64(lag_within_text(keys, lengths, START_TOKEN_HASH)) + words
    return keys
