import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from icelane.llm.bin_completion import (
    best_fit_decreasing,
    waste_lower_bound,
    pack_lengths,
)
from icelane.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from icelane.llm.queries import packed_sequences
from icelane.llm.shared.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    as_bytes,
    checksum,
    make_df,
    random_text,
    read_stored_rows,
    encode_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, piece int, length long"


def brute_force_min_bins(lengths, capacity):
    """Return the optimal bin count, using a bitmask DP that covers every item order.

    Each subset stores its minimum (bin count, load of the last bin).
    """
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        candidates = (
            (*best[subset ^ 1 << i], n)
            for i, n in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (bins, load + n) if load + n <= capacity else (bins + 1, n)
                for bins, load, n in candidates
            )
        )
    return best[-1][0]


def length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def split_into_pieces(rows, capacity):
    """Yield (doc_id, piece, start, ids) for each piece. The first piece holds the remainder."""
    for doc_id, text in rows:
        ids = encode_text(TOKENIZER_FILE, text, 0)
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            yield doc_id, piece, max(end - capacity, 0), ids[
                max(end - capacity, 0) : end
            ]


def expected_unpadded_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return sequences


@given(st.lists(st.integers(1, 30) | st.integers(6, 14), min_size=1, max_size=10))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_completed_search_finds_optimal_bin_count(lengths):
    bins = pack_lengths(np.array(lengths), 30, steps=10**6)
    assert Counter(n for bin_items in bins for n in bin_items) == Counter(lengths)
    assert max(map(sum, bins)) <= 30 and len(bins) == brute_force_min_bins(lengths, 30)
    assert waste_lower_bound(length_histogram(lengths, 30)) <= 30 * len(bins) - sum(
        lengths
    )


def test_search_finds_perfect_packings_that_best_fit_misses():
    rng, best_fit_misses = Random(1), 0
    for _ in range(30):
        split_points = [(rng.randint(26, 40), rng.randint(60, 74)) for _ in range(8)]
        lengths = np.array([n for a, b in split_points for n in (a, b - a, 100 - b)])
        assert len(pack_lengths(lengths, 100, steps=10**6)) == 8
        best_fit_misses += len(best_fit_decreasing(length_histogram(lengths, 100))) > 8
    assert best_fit_misses > 20


@pytest.mark.parametrize("steps", [0, 1, 50, 400])
def test_step_limited_search_packs_all_items_no_worse_than_best_fit(steps):
    lengths = np.random.default_rng(2).integers(20, 50, 300)
    bins = pack_lengths(lengths, 100, steps)
    assert (
        sorted(n for bin_items in bins for n in bin_items) == sorted(lengths)
        and max(map(sum, bins)) <= 100
    )
    assert len(bins) <= len(best_fit_decreasing(length_histogram(lengths, 100)))


def test_deep_search_over_short_pieces_has_low_peak_memory():
    lengths = np.random.default_rng(3).integers(150, 700, 4000)
    tracemalloc.start()
    bins = pack_lengths(lengths, 2048, steps=1000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        len(bins) < len(best_fit_decreasing(length_histogram(lengths, 2048)))
        and peak_bytes < 10 << 20
    )


def test_edge_case_documents_are_packed_without_token_loss(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "twice"), (9, "twice")]
    rows += [(n, " a" * (n - 1)) for n in (63, 64, 65, 128)] + [
        (10, random_text(Random(3), 5000))
    ]
    docs = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows), "piece", "length", "ids"
    )
    pieces_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), 0, 64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "row", "shard", "offset"), 64
    )

    packed_rows = packed_df.collect()
    expected = [
        (*piece_key, len(ids), as_bytes(ids))
        for *piece_key, ids in split_into_pieces(rows, 64)
    ]
    assert_same_rows((row[:5] for row in packed_rows), expected)
    assert {(row.row, row.shard) for row in packed_rows} == {("mine", "mine")}
    assert sorted(row.copy for row in packed_rows if row.doc_id == 9) == [0, 1]
    assert {
        row.sequence_id: row[1:] for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            [r.doc_id for r in pieces],
            [r.length for r in pieces],
            b"".join(r.ids for r in pieces),
        )
        for sequence_id, pieces in expected_unpadded_sequences(packed_rows, 64).items()
    }


def test_sharding_adds_at_most_one_sequence_per_shard_and_is_independent_of_partitioning(
    spark,
):
    rng = Random(4)
    rows = [(n, 0, rng.choice([300, rng.randint(1, 600)])) for n in range(3000)]
    baseline, repartitioned = (
        pack_pieces(
            make_df(spark, PIECE_SCHEMA, rows).repartition(n), 1000, shard_pieces=500
        ).collect()
        for n in (1, 5)
    )
    assert (
        sorted(baseline) == sorted(repartitioned)
        and sorted(row[:3] for row in baseline) == rows
    )
    unsharded_bins = best_fit_decreasing(
        length_histogram([row[2] for row in rows], 1000)
    )
    assert (
        len(expected_unpadded_sequences(baseline, 1000))
        <= len(unsharded_bins) + len(rows) / 500
    )


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark, PIECE_SCHEMA, [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)]
            ),
            8,
        )


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        make_df(spark, TEXT_SCHEMA), resolve_tokenizer_path(TOKENIZER_FILE), 0, 64
    )
    assert pack_pieces(pieces_df, 64).count() == 0


def test_sample_uses_no_more_sequences_than_best_fit(spark, small_sample):
    pieces = split_into_pieces(
        read_stored_rows(small_sample, "documents", "doc_id", "text"), 2048
    )
    expected = [(*piece_key, len(ids), checksum(ids)) for *piece_key, ids in pieces]
    packed_rows = packed_sequences(spark, small_sample).collect()
    assert_same_rows((row[:5] for row in packed_rows), expected)
    best_fit_bins = best_fit_decreasing(
        length_histogram([row.length for row in packed_rows], 2048)
    )
    assert len(expected_unpadded_sequences(packed_rows, 2048)) <= len(best_fit_bins)
