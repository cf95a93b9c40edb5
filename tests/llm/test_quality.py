"""Quality and toxicity classifier tests. All junk text and insults here are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from icelane.llm.cue_words import cue_density_features, learn_cue_stems
from icelane.llm.logistic import fit_logistic, compute_logits, sigmoid
from icelane.llm.quality import co_train
from icelane.llm.queries import read_corpus_table, train_quality_model, quality_scores
from icelane.llm.shared.words import TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    random_words,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_by_key

PAGE_SCHEMA = "doc_id long, text string, source string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def make_two_dialect_corpus():
    """Build a corpus in which odd-numbered documents are high quality.

    Each class has its own source and two dialects with disjoint vocabularies.
    """
    rng = Random(1)
    vocabularies = [random_words(rng, 25) for _ in range(4)]
    return [
        (
            n,
            " ".join(rng.choices(vocabularies[n % 4], k=60)),
            ("farm", "press")[n % 2],
            None,
        )
        for n in range(800)
    ]


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_000, 3))
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    labels = rng.random(20_000) < sigmoid(compute_logits(features, weights))
    assert fit_logistic(features, labels.astype(int), 0.1) == pytest.approx(
        weights, abs=0.1
    )


def test_predicts_held_out_labels_with_calibrated_probabilities(spark, sample):
    docs, labels = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = co_train(docs, labels.filter("doc_id % 2 = 0"), per_exchange=100)
    scores = rows_by_key(model.score(docs).drop("text"), "doc_id")
    held_out = [
        row
        for row in read_stored_rows(sample, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    for quality, min_recall in ((1, 0.97), (0, 0.8)):
        assert (
            np.mean(
                [
                    scores[doc_id].kept == label
                    for doc_id, label in held_out
                    if label == quality
                ]
            )
            >= min_recall
        )
    assert (
        np.mean(
            [(scores[doc_id].quality_score - label) ** 2 for doc_id, label in held_out]
        )
        < 0.03
    )
    assert min(model.classifiers["quality"].pseudo_labels.values()) > 100


def test_drops_held_out_toxic_documents_and_keeps_clean_ones(spark, sample):
    docs, labels = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 4 != 0"))
    scores = rows_by_key(model.score(docs).drop("text"), "doc_id")
    held_out = labels.filter("doc_id % 4 = 0").collect()
    assert (
        np.mean([scores[r.doc_id].kept for r in held_out if r.quality and not r.toxic])
        >= 0.97
    )
    assert np.mean([scores[r.doc_id].kept for r in held_out if r.toxic]) <= 0.35


def test_learns_cue_stems_shared_by_many_distinct_texts_of_one_class(spark):
    insults = ["Grob!", "(grobs)", "GROBE", "grobby", "grob", "grob."]
    rows = [(f"the {word} left", 1) for word in insults] + [("same old rant", 1)] * 9
    rows += [(f"the boat left at {n}", 0) for n in range(50)] + [
        (t, 0) for t in EDGE_CASE_TEXTS[1:]
    ]
    assert learn_cue_stems(make_df(spark, "text string, label int", rows), 0.2, 10) == (
        b"grob",
    )


def test_cue_features_are_zero_for_single_cue_or_low_density():
    texts = [
        "",
        "a grob",
        "Grobs, a GROBE!",
        "grob " * 3 + "a " * 5000,
        "grob " * 2 + "a " * 62,
    ]
    features = cue_density_features(TokenizedTexts.of(pa.array(texts)), (b"grob",))
    assert features.sum(axis=1).tolist() == [0, 0, 5, 0, 3]


def test_detects_unseen_insult_variants_with_edge_case_rows_and_partial_labels(spark):
    rng, toxic_ids = Random(2), set(range(0, 800, 7))

    def make_exclamations(doc_id):
        stems = ("Zuxq", "Zuxj") if doc_id in toxic_ids else ("Yopq", "Yopj")
        return "".join(
            f" {rng.choice(stems)}{ending}!" for ending in random_words(rng, 3)
        )

    rows = [
        (n, text + make_exclamations(n), *metadata)
        for n, text, *metadata in make_two_dialect_corpus()
    ]
    labels = [(n, n % 2 if n < 200 else None, int(n in toxic_ids)) for n in range(400)]
    labels += [(1, 1, 1), (401, 1, None), (900, 1, 1), (None, 1, 1)]
    docs = make_df(
        spark, PAGE_SCHEMA, [*rows, rows[7], *enumerate(EDGE_CASE_TEXTS, 900)]
    )
    docs = with_conflicting_columns(docs, "chances", "toxic", "toxic_score")
    labels_df = make_df(spark, f"{LABEL_SCHEMA}, rude int", labels)
    model = co_train(docs, labels_df, exchanges=1, per_exchange=40, toxic_column="rude")
    scored_rows = model.score(docs).collect()
    assert {r.doc_id for r in scored_rows if r.toxic_score > 0.5} == toxic_ids
    assert {r.doc_id for r in scored_rows if r.kept and r.doc_id < 800} == set(
        range(1, 800, 2)
    ) - toxic_ids
    assert len(scored_rows) == docs.count() and {
        (r.chances, r.toxic) for r in scored_rows
    } == {("mine",) * 2}


def test_metadata_view_pseudo_labels_extend_content_view_to_unlabelled_vocabulary(
    spark,
):
    rows = make_two_dialect_corpus()
    docs = make_df(spark, PAGE_SCHEMA, rows)
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, n % 2) for n, *_ in rows if n % 4 < 2]
    )
    text_only_df = make_df(
        spark, PAGE_SCHEMA, [row[:2] for row in rows if row[0] % 4 >= 2]
    )

    def mean_absolute_error(num_rounds):
        scored_df = co_train(
            docs, labels_df, exchanges=num_rounds, per_exchange=60
        ).score(text_only_df)
        return np.mean(
            [abs(row.quality_score - row.doc_id % 2) for row in scored_df.collect()]
        )

    assert mean_absolute_error(2) < 0.05 and mean_absolute_error(0) > 0.2


def test_scores_all_edge_case_rows_independently_of_partitioning(spark):
    rows = make_two_dialect_corpus()[:200]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 900),
        (None, *rows[1][1:]),
        rows[1],
        (950, rows[1][1] * 3000),
    ]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (9999, 1),
    ]
    docs = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows), "tags", "label", "kept", "quality_score"
    )
    labels_df = with_conflicting_columns(
        make_df(spark, LABEL_SCHEMA, [*labels, (900, 1)]), "text", "label"
    )
    baseline_df, repartitioned_df = (
        co_train(df, labels_df, max_labelled=60, exchanges=1, per_exchange=20).score(df)
        for df in (docs.repartition(1), docs.repartition(6))
    )
    scored_rows = baseline_df.drop("text").collect()
    assert_same_rows(repartitioned_df.drop("text").collect(), scored_rows)
    assert len(scored_rows) == len(rows) and baseline_df.columns == docs.columns
    assert all(
        0 <= row.quality_score <= 1 and row.tags == "mine" for row in scored_rows
    )
    assert [
        row.quality_score for row in scored_rows if row.doc_id in (900, 901, 902)
    ] == [0] * 3
    assert [row.kept for row in scored_rows if row.doc_id in (None, 1)] == [True] * 3


@pytest.mark.parametrize(
    ("labels", "kept"), [([], True), ([(0, 1)], True), ([(0, 0)], False)]
)
def test_handles_empty_or_single_class_labels(spark, labels, kept):
    docs = make_df(spark, PAGE_SCHEMA, make_two_dialect_corpus()[:4])
    scored_df = co_train(docs, make_df(spark, LABEL_SCHEMA, labels)).score(docs)
    assert [row.kept for row in scored_df.collect()] == [kept] * 4


@pytest.mark.parametrize("toxic", [None, 0])
def test_flags_nothing_as_toxic_without_toxic_examples(spark, toxic):
    docs = make_df(spark, PAGE_SCHEMA, make_two_dialect_corpus()[:4])
    model = train_quality_model(
        docs, make_df(spark, f"{LABEL_SCHEMA}, toxic int", [(0, 1, toxic)])
    )
    assert not model.cues and all(row.kept for row in model.score(docs).collect())


def test_empty_input_returns_no_scores(spark):
    docs = make_df(spark, PAGE_SCHEMA)
    labels_df = make_df(spark, f"{LABEL_SCHEMA}, toxic int", [(1, 1, 1), (2, 0, 0)])
    assert train_quality_model(docs, labels_df).score(docs).count() == 0
    assert (
        co_train(docs, make_df(spark, LABEL_SCHEMA, [(1, 1), (2, 0)]))
        .score(docs)
        .count()
        == 0
    )


def test_scores_every_sample_document(spark, small_sample):
    scores = rows_by_key(quality_scores(spark, small_sample), "doc_id")
    assert scores.keys() == {
        row[0] for row in read_stored_rows(small_sample, "documents", "doc_id")
    }
    assert 0.7 < np.mean([row.kept for row in scores.values()]) < 0.97
