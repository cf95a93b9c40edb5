import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from icelane.llm.mixing import explode_copies, plan_mix, compute_source_targets
from icelane.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_NODE_PATTERN,
    make_df,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"


def corpus():
    """Build a skewed corpus in which one source holds a third of the rows, all with the same text.

    Two of the source names sort differently in UTF-16 than in code point order.
    """
    rng = Random(1)
    doc_counts = {"B": 300, "a": 200, "": 3, "￦": 150, "\U0001f9ca": 5, None: 100}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "word\t" * rng.randint(1, 60), source) for n, source in enumerate(sources)
    ]
    rows += [(n, "the same text", "hot") for n in range(1000, 1400)]
    rows += [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 2000)]
    return rows + [
        (None, "no id", "a"),
        (3000, None, "silent"),
        (3001, "x " * 5000, "B"),
        rows[0],
    ]


def expected_source_targets(sizes):
    """Compute targets by capping sources and redistributing the excess until none exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    expected = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert_same_rows(((row.doc_id, row.size, row.source) for row in plan), expected)
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in expected_source_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size <= 3 * row.size
            assert row.copies in (
                (math.floor(rate), math.ceil(rate)) if row.size else (0,)
            )
        assert abs(sum(row.copies - rate for row in source_rows if row.size)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_each_source_is_within_one_document_of_target(spark, all_plans):
    docs = with_conflicting_columns(
        make_df(spark, SOURCE_TEXT_SCHEMA, corpus()), "cell", "draw", "expected", "size"
    )
    plan_df = plan_mix(docs, (5, 2, 1))
    plan = plan_df.collect()
    assert_meets_targets(plan, corpus())
    assert {(row.cell, row.draw, row.expected) for row in plan} == {("mine",) * 3}
    expected_copies = [(row.doc_id, copy) for row in plan for copy in range(row.copies)]
    assert_same_rows(
        explode_copies(plan_df).select("doc_id", "copy").collect(), expected_copies
    )
    assert not PYTHON_NODE_PATTERN.search(all_plans(plan_df))


def test_mix_depends_on_seed_but_not_partitioning(spark, as_if_large):
    docs = make_df(spark, SOURCE_TEXT_SCHEMA, corpus())
    baseline, repartitioned, reseeded = (
        Counter(
            plan_mix(docs.repartition(n), (5, 2, 1), seed=seed).drop("text").collect()
        )
        for n, seed in ((1, 0), (7, 0), (1, 1))
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize(
    ("weights", "share", "targets"),
    [
        ({"a": 1, "b": 1, None: 2}, 0.1, {"a": 25, "b": 25, None: 50}),
        ({"a": 1, "b": 1, None: 2}, 1.0, {"a": 30, "b": 270, None: 700}),
        ({"a": 1, "b": 1}, 1.0, {"a": 30, "b": 270, None: 0}),
        ([0], 1.0, {"a": 0, "b": 0, None: 0}),
    ],
)
def test_source_targets_match_hand_computed_values(spark, weights, share, targets):
    sizes_df = make_df(
        spark, "source string, source_size long", [("a", 10), ("b", 90), (None, 900)]
    )
    targets_df = compute_source_targets(sizes_df, weights, share, 3).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == pytest.approx(targets)


def test_empty_input_returns_empty_mix(spark):
    assert (
        explode_copies(plan_mix(make_df(spark, SOURCE_TEXT_SCHEMA), (5, 2, 1))).count()
        == 0
    )


def test_sample_mix_meets_targets(spark, sample):
    rows = read_stored_rows(sample, "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix(spark, sample).collect(), rows)
