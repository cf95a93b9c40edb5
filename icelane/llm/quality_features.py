"""Task-local feature extraction for the two views used by the quality classifiers.

The content view encodes the words in a text, independent of its source and layout. The metadata
view encodes the page's source and layout, independent of its words.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import zstandard

from icelane.llm.cue_words import cue_density_features
from icelane.llm.shared.arrays import (
    from_binary,
    lengths_to_row_indices,
    run_length_encode,
    splitmix64,
)
from icelane.llm.shared.words import TokenizedTexts

WORD_BUCKETS = 768
ENDING_BUCKETS = 256
TAG_BUCKETS = 128

# Words are binned by relative frequency in the text: above 1/2, above 1/4, and so on.
SHARE_CLASSES = 8

# Smoothing terms added to the text length, so that very short texts get near-neutral features.
PRIOR_WORDS = 8
PRIOR_BYTES = 16

# Each layout metric is clipped to [0, 1] and linearly interpolated over this many evenly spaced knots.
KNOTS = 9

# Byte classes whose frequencies describe the layout. All remaining bytes form one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,",
    bytes(range(128, 256)),
)


def _histograms(
    doc_indices: np.ndarray,
    bins: np.ndarray,
    num_docs: int,
    num_bins: int,
    weights=None,
):
    return np.bincount(
        doc_indices * num_bins + bins, weights, num_docs * num_bins
    ).reshape(num_docs, num_bins)


def extract_content_features(
    words: TokenizedTexts, cues: tuple[bytes, ...]
) -> np.ndarray:
    """Return square-rooted histograms of word hashes, suffixes and term frequencies, plus cue density."""
    num_docs = len(words.lengths)
    doc_word_pairs, counts = run_length_encode(
        np.sort(lengths_to_row_indices(words.lengths) << 32 | words.codes)
    )
    doc_indices = doc_word_pairs >> 32
    codes = doc_word_pairs & 0xFFFFFFFF
    term_freqs = counts / (words.lengths[doc_indices] + PRIOR_WORDS)

    vocab_bytes, offsets = from_binary(words.vocabulary, np.uint8)
    last_pos = offsets[codes + 1] - 1
    suffixes = (
        vocab_bytes[np.maximum(last_pos - 1, offsets[codes])].astype(np.uint64) << 8
        | vocab_bytes[last_pos]
    )
    binnings = (
        (words.vocabulary_hashes()[codes] % WORD_BUCKETS, WORD_BUCKETS),
        (splitmix64(suffixes) % ENDING_BUCKETS, ENDING_BUCKETS),
        (np.minimum(-np.log2(term_freqs), SHARE_CLASSES - 1), SHARE_CLASSES),
    )
    histograms = [
        _histograms(doc_indices, bins.astype(np.int64), num_docs, n, term_freqs)
        for bins, n in binnings
    ]
    return np.hstack(
        [*map(np.sqrt, histograms), cue_density_features(words, cues)]
    ).astype(np.float16)


def extract_metadata_features(texts: pa.Array, tags: pa.Array) -> np.ndarray:
    """Encode size, compression ratio, byte class frequencies and hashed tags (e.g. source, language)."""
    data, offsets = from_binary(texts, np.uint8)
    num_docs, sizes = len(texts), np.diff(offsets)
    byte_to_class = np.full(256, len(BYTE_CLASSES))
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    class_counts = _histograms(
        lengths_to_row_indices(sizes),
        byte_to_class[data],
        num_docs,
        len(BYTE_CLASSES) + 1,
    )

    compressor = zstandard.ZstdCompressor(level=1)
    zstd_sizes = np.array(
        [
            len(compressor.compress(data[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    padded = sizes + PRIOR_BYTES
    metrics = np.column_stack(
        [np.log2(padded) / 24, zstd_sizes / padded, np.sqrt(class_counts.T / padded).T]
    )
    knot_weights = 1 - np.abs(
        np.clip(metrics, 0, 1)[:, :, None] * (KNOTS - 1) - np.arange(KNOTS)
    )

    doc_indices = lengths_to_row_indices(np.diff(tags.offsets.to_numpy()))
    tag_counts = _histograms(
        doc_indices, tags.flatten().to_numpy() % TAG_BUCKETS, num_docs, TAG_BUCKETS
    )
    return np.hstack(
        [np.maximum(knot_weights, 0).reshape(num_docs, -1), tag_counts / 4]
    ).astype(np.float16)
