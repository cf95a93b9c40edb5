"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of every order. The weights depend on the token's bucket: the longest context seen in training and
that context's count on a log2 scale. They are fitted by expectation-maximisation (EM) on
leave-one-out counts: each training document is excluded in turn and predicted from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icelane.llm.shared.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    run_length_encode,
)
from icelane.llm.shared.corpus_counts import DocumentBlock, BlockedCorpus
from icelane.llm.shared.frames import materialize
from icelane.llm.shared.words import ngram_keys, lag_within_text

# Arbitrary hash value for the end-of-text token.
END_TOKEN_HASH = np.uint64(0xD1B54A32D192ED03)

MAX_ORDER = 4

# Buckets per n-gram order. Context counts are bucketed by floor(log2(count)).
LEVELS = 64

# For EM, estimates are quantized to powers of this ratio. The last level means probability zero.
QUANTIZATION_RATIO = 0.5**0.5
QUANTIZATION_LEVELS = 128

# EM stops once every weight changes by less than this.
EM_TOLERANCE = 1e-5

_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


@dataclass(frozen=True)
class _TrainingStats:
    """Size statistics of the training set. `tokens` and `vocabulary` include the end token."""

    docs: int
    tokens: int
    vocabulary: int


def _block_ngram_keys(block: DocumentBlock, n: int) -> np.ndarray:
    tokens = np.insert(
        block.words, lengths_to_offsets(block.lengths)[1:], END_TOKEN_HASH
    )
    return ngram_keys(tokens, block.lengths + 1, n)


def _count_ngrams(n: int, block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-gram keys and their counts in its training documents."""
    keys = _block_ngram_keys(block, n)
    distinct_keys, counts = run_length_encode(np.sort(keys))
    held_out_keys, held_out_counts = run_length_encode(
        np.sort(keys[np.repeat(~block.counted, block.lengths + 1)])
    )
    counts[np.searchsorted(distinct_keys, held_out_keys)] -= held_out_counts
    return distinct_keys, counts


def _lookup_training_counts(
    block: DocumentBlock, n: int, totals: np.ndarray, deleted: bool
) -> np.ndarray:
    """Return each token's n-gram training count, excluding its own document if `deleted`."""
    _, key_indices = np.unique(_block_ngram_keys(block, n), return_inverse=True)
    if not deleted:
        return totals[key_indices]
    doc_ngram_keys = (
        lengths_to_row_indices(block.lengths + 1) * len(totals) + key_indices
    )
    _, inverse, in_doc_counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    return totals[key_indices] - in_doc_counts[inverse]


def _compute_ml_estimates(
    block: DocumentBlock,
    totals: list[np.ndarray],
    training: _TrainingStats,
    deleted: bool,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimates from order 1 upwards."""
    lengths = block.lengths + 1
    context_counts = np.repeat(training.tokens - deleted * lengths, lengths)
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = []
    for n, order_totals in enumerate(totals, 1):
        counts = _lookup_training_counts(block, n, order_totals, deleted)
        denominators = np.maximum(context_counts, 1)
        count_level = np.log2(denominators).astype(np.int64) if n > 1 else 0
        buckets = np.where(context_counts > 0, n * LEVELS + count_level, buckets)
        estimates.append(counts / denominators)
        context_counts = lag_within_text(counts, lengths, training.docs - deleted)
    return buckets, estimates


def _held_out_counts(
    training: _TrainingStats, block: DocumentBlock, totals: list[np.ndarray]
) -> pa.Table:
    """Count training tokens per bucket and cell (combination of quantized leave-one-out estimates).

    This histogram is all that EM needs, and its size is bounded regardless of corpus size.
    """
    cells, estimates = _compute_ml_estimates(block, totals, training, deleted=True)
    for estimate in estimates:
        level = np.log(
            np.clip(estimate, QUANTIZATION_RATIO ** (QUANTIZATION_LEVELS - 1), 1)
        ) / np.log(QUANTIZATION_RATIO)
        cells = cells * QUANTIZATION_LEVELS + np.rint(level).astype(np.int64)
    cells, counts = run_length_encode(
        np.sort(cells[np.repeat(block.counted, block.lengths + 1)])
    )
    buckets, cells = np.divmod(cells, QUANTIZATION_LEVELS ** len(totals))
    return pa.table({"bucket": buckets, "cell": cells, "tokens": counts})


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` by EM, weighting rows by `counts`.

    Each component gets a pseudocount of one, so no weight is zero. This also makes the objective
    strictly concave, so EM converges.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    while True:
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            return weights


def _fit_bucket_weights(
    held_out_counts: DataFrame, order: int, training: _TrainingStats
) -> np.ndarray:
    """Fit mixture weights per bucket. Empty buckets use the nearest bucket of the same order."""

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        bucket = cells["bucket"][0].as_py()
        levels = np.column_stack(
            np.unravel_index(cells["cell"].to_numpy(), [QUANTIZATION_LEVELS] * order)
        )
        estimates = np.where(
            levels < QUANTIZATION_LEVELS - 1, QUANTIZATION_RATIO**levels, 0
        )[:, : bucket // LEVELS]
        estimates = np.insert(estimates, 0, 1 / (training.vocabulary + 1), axis=1)
        weights = fit_mixture_weights(estimates, cells["tokens"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [weights]})

    cell_counts = held_out_counts.groupBy("bucket", "cell").agg(
        F.sum("tokens").alias("tokens")
    )
    fitted = cell_counts.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    table = materialize(fitted, "mixture-weights")
    weights_by_bucket = dict(table.rows.collect())
    table.release()

    weights = np.zeros(((order + 1) * LEVELS, order + 1))
    for bucket in range(len(weights)):
        bucket_order = bucket // LEVELS
        candidates = [
            (abs(other - bucket), other)
            for other in weights_by_bucket
            if other // LEVELS == bucket_order
        ]
        weights[bucket, : bucket_order + 1] = (
            weights_by_bucket[min(candidates)[1]]
            if candidates
            else 1 / (bucket_order + 1)
        )
    return weights


def _score_block(
    training: _TrainingStats,
    weights: np.ndarray,
    block: DocumentBlock,
    totals: list[np.ndarray],
) -> pa.Table:
    buckets, estimates = _compute_ml_estimates(block, totals, training, deleted=False)
    interpolated_probs = weights[buckets, 0] / (training.vocabulary + 1)
    for n, estimate in enumerate(estimates, 1):
        interpolated_probs += weights[buckets, n] * estimate
    unigram_counts = np.rint(estimates[0] * training.tokens)
    add_one_probs = (unigram_counts + 1) / (training.tokens + training.vocabulary + 1)
    doc_starts = lengths_to_offsets(block.lengths + 1)[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.counted,
            "n_tokens": block.lengths + 1,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), training.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), doc_starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
        }
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train a model on the documents that are not `held_out`, then score every document in full.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. No n-grams
    are pruned. Returns, per row: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under add-one unigrams), score (log10 probability
    under the model) and perplexity. Training documents are scored with their own counts included.

    Null text is treated as empty and yields only the end token. Rows where `held_out` is null are
    used for training. Every row is counted and scored, including those with null or duplicate ids.
    With no training documents, every token maps to the unknown token and all scores are 0. Other
    columns are ignored. Empty input returns an empty result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    corpus = BlockedCorpus(
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            (~held_out.eqNullSafe(True)).alias("counted"),
            F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        )
    )
    totals = [corpus.totals(partial(_count_ngrams, n)) for n in range(1, order + 1)]
    num_tokens = corpus.counted_words + corpus.counted_docs
    training = _TrainingStats(
        corpus.counted_docs, num_tokens, corpus.distinct_keys(totals[0])
    )

    counts_schema = "bucket long, cell long, tokens long"
    held_out_counts = corpus.map(
        totals, partial(_held_out_counts, training), counts_schema
    )
    weights = _fit_bucket_weights(held_out_counts, order, training)

    scores = materialize(
        corpus.map(totals, partial(_score_block, training, weights), _SCORES_SCHEMA),
        "lm-scores",
    )
    corpus.release()
    return scores.rows.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
