from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from icelane.duckdb_sql import load_duckdb_sql
from icelane.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from icelane.llm.queries import text_duplicates
from icelane.llm.shared import corpus_counts
from icelane.llm.signatures import prefix_signatures
from tests.llm.support import (
    CROSS_JOIN_NODE_PATTERN,
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df,
    random_words,
    random_text,
    smallest_reachable,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows


def make_shingles(text, n):
    words = split_words(text)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def meets_jaccard_threshold(a, b, threshold):
    return bool(a) and len(a & b) >= threshold * len(a | b)


def brute_force_clusters(rows, n, threshold):
    shingle_sets = [(doc_id, make_shingles(text, n)) for doc_id, text in rows]
    sets_with_id = [item for item in shingle_sets if item[0] is not None]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(sets_with_id, 2)
        if meets_jaccard_threshold(a, b, threshold)
    )
    roots = smallest_reachable(dict(sets_with_id), edges)
    return [
        (doc_id, len(shingles), roots.get(doc_id)) for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(100, 10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_sets_meeting_threshold_always_share_a_signature(threshold):
    rng = Random(1)
    vocab = [rng.getrandbits(64) for _ in range(300)]
    sets = [
        set(rng.choices(vocab, range(300), k=rng.randint(1, 200))) for _ in range(60)
    ]
    for token_set in sets[:60] * 3:
        num_changes = rng.randint(0, int(len(token_set) * (1 - threshold)) + 1)
        sets.append(
            token_set
            ^ set(rng.sample(rng.choice([vocab, sorted(token_set)]), num_changes))
            or token_set
        )
    doc_freq = Counter(token for token_set in sets for token in token_set)

    def compute_signatures(token_set):
        shared_tokens = sorted(
            (doc_freq[token], token) for token in token_set if doc_freq[token] > 1
        )
        class_sizes = np.bincount(
            np.searchsorted([10, 60], [n for n, _ in shared_tokens]), minlength=3
        )
        tokens = np.array([token for _, token in shared_tokens], np.uint64)
        return set(
            prefix_signatures(tokens, class_sizes, len(token_set), threshold).tolist()
        )

    pairs = combinations(
        [(token_set, compute_signatures(token_set)) for token_set in sets], 2
    )
    shares_signature = [
        bool(x & y)
        for (a, x), (b, y) in pairs
        if meets_jaccard_threshold(a, b, threshold)
    ]
    assert len(shares_signature) > 100 and all(shares_signature)


@pytest.mark.parametrize(("n", "threshold"), [(4, "0.85"), (2, "0.5")])
def test_chained_near_duplicates_and_edge_cases_match_brute_force(
    spark, monkeypatch, all_plans, n, threshold
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 8000)
    rng = Random(2)
    passage = random_words(rng, 40)
    texts = [random_words(rng, rng.randint(1, 120)) for _ in range(30)]
    texts += [passage + random_words(rng, rng.randint(0, 12)) for _ in range(25)]
    for _ in range(170):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    rows = assign_random_ids(rng, texts)
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, "ONE\n"),
        (21, "été"),
        (22, "ÉTÉ"),
        (23, "one " * 9),
    ]
    rows += [(None, rows[0][1]), rows[1], (rows[2][0], rows[3][1])]
    docs_df = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows), "counted", "component_id", "pivot"
    )
    result = cluster_near_duplicates(docs_df, n, float(threshold), class_limits=(2, 8))
    assert_same_rows(
        result.collect(), brute_force_clusters(rows, n, Fraction(threshold))
    )
    assert not CROSS_JOIN_NODE_PATTERN.search(all_plans(result))


def test_groups_exceeding_strip_size_match_brute_force(spark, as_if_large):
    rng = Random(3)
    base_words = random_words(rng, 80)
    texts = [base_words] * 60 + [
        apply_random_edits(rng, base_words, rng.randint(1, 6)) for _ in range(80)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[60:]]
    rows = assign_random_ids(rng, texts)
    expected = brute_force_clusters(rows, 5, Fraction(4, 5))
    result = cluster_near_duplicates(
        make_df(spark, TEXT_SCHEMA, rows), strip_shingles=1000
    )
    assert_same_rows(result.collect(), expected)
    assert 10 < len({row[2] for row in expected}) < 100


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = Random(4)
    words = [f"w{n}" for n in range(104)]
    prefix = random_text(rng, 20_000)
    rows = [(3, " ".join(words)), (2, " ".join(words[:84])), (1, " ".join(words[21:]))]
    rows += [
        (4, prefix),
        (5, f"{prefix} end"),
        (6, f"{prefix} {random_text(rng, 10_000)}"),
    ]
    rows += [(None, prefix), (7, None), (8, None)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows), "component_id")
    )
    expected = [(doc_id, "mine") for doc_id in (1, 2, 4, 6, None, 7, 8)]
    assert_same_rows(deduped_df.drop("text").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_df(spark, TEXT_SCHEMA)).count() == 0


def test_sample_data_matches_duckdb_sql(spark, sample):
    assert_matches_sql(
        text_duplicates(spark, sample), sample, load_duckdb_sql("text_classes")
    )
