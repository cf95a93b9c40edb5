import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from icelane.llm.language_model import fit_mixture_weights, score_documents
from icelane.llm.queries import language_model_scores
from icelane.llm.shared import corpus_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

SPLIT_TEXT_SCHEMA = "doc_id long, text string, unseen boolean"
EXACT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def extract_ngrams(text, order):
    """Return each token's n-grams, shortest first. None is both the padding and end-of-text token."""
    padded = [None] * order + split_words(text) + [None]
    return [
        [(tuple(padded[i - n : i]), padded[i]) for n in range(order)]
        for i in range(order, len(padded))
    ]


def count_ngrams(events):
    """Return the n-gram counts and the context counts."""
    ngrams = [ngram for event in events for ngram in event]
    return Counter(ngrams), Counter(context for context, _ in ngrams)


def expected_exact_columns(rows):
    counts = Counter(
        w
        for _, text, held_out in rows
        if not held_out
        for w in [*split_words(text), None]
    )
    total = counts.total()
    for doc_id, text, held_out in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, bool(held_out), len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score


def expected_interpolated_scores(rows, order):
    """Compute reference scores token by token using deleted interpolation, with EM on unrounded estimates."""
    train_docs = [
        extract_ngrams(text, order) for _, text, held_out in rows if not held_out
    ]
    ngram_counts, context_counts = count_ngrams(
        event for events in train_docs for event in events
    )
    uniform_prob = 1 / (sum(not context for context, _ in ngram_counts) + 1)

    def estimate_probs(event, excluded_ngrams, excluded_contexts):
        observed = [
            (g, n)
            for g in event
            if (n := context_counts[g[0]] - excluded_contexts[g[0]])
        ]
        bucket = len(observed), observed[-1][1].bit_length() if len(observed) > 1 else 0
        return bucket, [
            uniform_prob,
            *((ngram_counts[g] - excluded_ngrams[g]) / n for g, n in observed),
        ]

    leave_one_out_probs = defaultdict(list)
    for events in train_docs:
        doc_counts = count_ngrams(events)
        for bucket, probs in (estimate_probs(event, *doc_counts) for event in events):
            leave_one_out_probs[bucket].append(probs)
    weights = {
        b: fit_mixture_weights(np.array(p), np.ones(len(p)))
        for b, p in leave_one_out_probs.items()
    }

    def log_prob(event):
        (depth, level), probs = estimate_probs(event, Counter(), Counter())
        nearest_bucket = min(
            (b for b in weights if b[0] == depth), key=lambda b: (abs(b[1] - level), b)
        )
        return math.log10(weights[nearest_bucket] @ probs)

    return [sum(map(log_prob, extract_ngrams(text, order))) for _, text, _ in rows]


def make_phrase_corpus():
    rng = Random(1)
    phrases = [random_text(rng, rng.randint(1, 4)) for _ in range(40)]

    def make_text(num_phrases):
        parts = [
            *rng.choices(phrases, range(40, 0, -1), k=num_phrases),
            random_text(rng, 1),
        ]
        return rng.choice([str.upper, str.lower])(
            " ".join(rng.sample(parts, len(parts)))
        )

    rows = [(n, make_text(rng.randint(1, 14)), n % 5 == 0) for n in range(10, 310)]
    rows += [
        (n, text, held_out)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for held_out in (True, None)
    ]
    return rows + [(None, make_text(3), False), (8, make_text(2000), True), rows[1]]


def test_em_recovers_true_mixture_weights():
    component_probs = np.array(
        [[0.7, 0.1, 0.25], [0.1, 0.6, 0.25], [0.1, 0.3, 0.25], [0.1, 0.0, 0.25]]
    )
    counts = 1e7 * component_probs @ [0.5, 0.3, 0.2]
    assert fit_mixture_weights(component_probs, counts) == pytest.approx(
        [0.5, 0.3, 0.2], abs=1e-3
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_across_multiple_blocks_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(corpus_counts, "WORDS_PER_SHARD", 1000)
    rows = make_phrase_corpus()
    docs_df = with_conflicting_columns(
        make_df(spark, SPLIT_TEXT_SCHEMA, rows), "counted", "block", "score"
    )
    scored_rows = score_documents(docs_df, F.col("unseen"), order).collect()

    assert_same_rows(
        (row[: len(EXACT_COLUMNS)] for row in scored_rows), expected_exact_columns(rows)
    )
    expected = dict(
        zip(
            ((n, bool(held_out)) for n, _, held_out in rows),
            expected_interpolated_scores(rows, order),
        )
    )
    assert {row[:2]: row.score for row in scored_rows} == pytest.approx(
        expected, rel=0.01
    )
    if order > 1:
        held_out_rows = [row for row in scored_rows if row.held_out]
        assert sum(row.score for row in held_out_rows) > 0.6 * sum(
            row.base_score for row in held_out_rows
        )


def test_all_tokens_are_unknown_without_training_documents(spark):
    docs_df = make_df(spark, SPLIT_TEXT_SCHEMA, [(1, "a b", True)])
    (row,) = score_documents(docs_df, F.col("unseen"), order=2).collect()
    assert row == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(make_df(spark, SPLIT_TEXT_SCHEMA), F.col("unseen")).count() == 0
    )


def test_model_outperforms_add_one_unigram_baseline_on_held_out_sample(spark, sample):
    texts = read_stored_rows(sample, "documents", "doc_id", "text")
    rows = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, text in texts
    ]
    scored_df = language_model_scores(spark, sample)
    assert_same_rows(
        scored_df.select(*EXACT_COLUMNS).collect(), expected_exact_columns(rows)
    )
    model_score, base_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < model_score < 0
