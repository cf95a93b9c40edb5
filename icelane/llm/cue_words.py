"""Learn cue words that are strong indicators of a document class from labelled texts.

A few insults are enough to make a page toxic, but feature hashing dilutes their signal with the
other words in the same bucket. Cue words are therefore matched by stem, and their density is passed
to the classifier as separate features.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icelane.llm.shared.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    run_length_encode,
    rebatch_by_text_size,
)
from icelane.llm.shared.words import TokenizedTexts

SLICE_BYTES = 1 << 20

# A word's stems are its byte prefixes of these lengths, which its inflected forms share.
STEM_LENGTHS_BYTES = (4, 5, 6, 7, 32)

# Minimum fraction of the labelled texts containing a cue that must belong to its class.
MIN_PRECISION = 0.9

# Minimum likelihood ratio of a cue's observed precision against the class base rate.
MIN_LIKELIHOOD_RATIO = 500

# Each step k defines one feature that ramps from 0 to 1 as the density doubles from 2**-k.
DENSITY_STEPS = np.arange(5, 10)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim(words, string.punctuation)).cast(pa.binary())


def _extract_stems(normalized_words: pa.Array) -> pa.Array:
    """Return the stems of all words, concatenated by stem length with the shortest first."""
    return pa.concat_arrays(
        [pc.binary_slice(normalized_words, 0, size) for size in STEM_LENGTHS_BYTES]
    )


def _has_stem(normalized_words: pa.Array, stems: pa.Array) -> np.ndarray:
    """Return a mask of words matching any stem. A shortest-stem prefilter rules out most words."""
    prefixes = (
        pc.binary_slice(values, 0, min(STEM_LENGTHS_BYTES))
        for values in (normalized_words, stems)
    )
    mask = np.array(pc.is_in(*prefixes))
    matches = np.array(pc.is_in(_extract_stems(normalized_words.filter(mask)), stems))
    mask[np.flatnonzero(mask)] = matches.reshape(len(STEM_LENGTHS_BYTES), -1).any(
        axis=0
    )
    return mask


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies of each stem: overall (`texts`) and label 1 (`hits`)."""
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        words = TokenizedTexts.of(batch["text"])
        stems = _extract_stems(_normalize_words(words.vocabulary)).dictionary_encode()
        codes = stems.indices.to_numpy().reshape(len(STEM_LENGTHS_BYTES), -1)[
            :, words.codes
        ]
        doc_stem_pairs, _ = run_length_encode(
            np.sort(lengths_to_row_indices(words.lengths) << 32 | codes, axis=None)
        )
        is_positive = batch["label"].to_numpy()[doc_stem_pairs >> 32] == 1
        positive_counts, doc_counts = (
            np.bincount(pairs & 0xFFFFFFFF, minlength=len(stems.dictionary))
            for pairs in (doc_stem_pairs[is_positive], doc_stem_pairs)
        )
        stem_counts = pa.record_batch(
            {"stem": stems.dictionary, "hits": positive_counts, "texts": doc_counts}
        )
        yield stem_counts.filter(doc_counts > 0)


def learn_cue_stems(
    labelled: DataFrame, base_rate: float, limit: int
) -> tuple[bytes, ...]:
    """Return up to `limit` stems that best predict label 1 from non-null (text, label) rows.

    `base_rate` is the fraction of documents with that label. Words are stripped of surrounding
    punctuation and ASCII-lowercased. A stem counts once per distinct text, and ties are broken by
    stem in ascending order.
    """
    distinct_texts = labelled.groupBy("text").agg(F.min("label").alias("label"))
    partial_counts = distinct_texts.mapInArrow(
        _count_stems, "stem binary, hits long, texts long"
    )
    stem_counts = partial_counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in ("hits", "texts"))
    )
    positives = F.col("hits")
    negatives = F.col("texts") - F.col("hits")
    precision = positives / F.col("texts")
    negative_term = F.when(
        negatives > 0, negatives * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = positives * F.log(precision / base_rate) + negative_term
    is_cue = (precision >= max(MIN_PRECISION, base_rate)) & (
        log_likelihood_ratio >= math.log(MIN_LIKELIHOOD_RATIO)
    )
    top_stems = (
        stem_counts.filter(is_cue)
        .orderBy(log_likelihood_ratio.desc(), "stem")
        .limit(limit)
    )
    return tuple(bytes(row.stem) for row in top_stems.collect())


def cue_density_features(
    words: TokenizedTexts, cue_stems: tuple[bytes, ...]
) -> np.ndarray:
    """Compute cue density features per text, ignoring the first match as it may be spurious."""
    is_cue = _has_stem(
        _normalize_words(words.vocabulary), pa.array(cue_stems, pa.binary())
    )
    cue_counts = np.diff(
        lengths_to_offsets(is_cue[words.codes])[lengths_to_offsets(words.lengths)]
    )
    density = np.maximum(cue_counts - 1, 0) / np.maximum(words.lengths, 1)
    return np.clip(density[:, None] * 2.0**DENSITY_STEPS - 1, 0, 1)
