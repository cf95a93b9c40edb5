"""A document quality classifier trained with co-training (Blum and Mitchell 1998).

One classifier uses a document's words and the other its page metadata (see `quality_features`). In
each round both score the whole corpus, and each passes its most confident predictions to the other
as pseudo-labels. Finally, each view is calibrated on held-out labels that neither was trained on,
and their log-odds contributions are summed.

Fluent text can still be abusive. When toxicity labels are available, a toxicity classifier is
trained in the same way on the same views, and a document must pass both checks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icelane.llm.cue_words import learn_cue_stems
from icelane.llm.logistic import fit_logistic, compute_logits, sigmoid
from icelane.llm.quality_features import (
    extract_content_features,
    extract_metadata_features,
)
from icelane.llm.shared.arrays import (
    from_binary,
    release_memory,
    rebatch_by_text_size,
    to_binary,
)
from icelane.llm.shared.frames import (
    bounded_sample,
    with_passthrough_columns,
    restore_columns,
    materialize,
)
from icelane.llm.shared.words import TokenizedTexts
from icelane.operators.keyed import top_k_per_group

VIEWS = ("content", "metadata")
SLICE_BYTES = 2 << 20
L2_PENALTY = 0.1

# Salt buckets for the first stage of the top-k, so that no single task receives every candidate.
HEATS = 256

# Every Nth labelled row is held out for calibration, which is regularized towards the identity.
CALIBRATION_EVERY = 5
CALIBRATION_L2_PENALTY = 2.0


def _input_columns(text_column: str, tag_columns: Sequence[str]) -> list[Column]:
    tags = F.array(*(F.xxhash64(F.lit(name), F.col(name)) for name in tag_columns))
    text = F.coalesce(F.col(text_column), F.lit(""))
    return [text.alias("text"), tags.cast("array<long>").alias("tags")]


def _extract_views(
    batch: pa.RecordBatch, cues: tuple[bytes, ...]
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the feature matrix for each view and a mask of the documents that contain words."""
    words = TokenizedTexts.of(batch["text"])
    metadata = extract_metadata_features(batch["text"], batch["tags"])
    return {
        "content": extract_content_features(words, cues),
        "metadata": metadata,
    }, words.lengths > 0


def _serialize_views(
    cues: tuple[bytes, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        views, has_words = _extract_views(batch, cues)
        encoded = {
            view: to_binary(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )
            for view, matrix in views.items()
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **encoded}).filter(has_words)


def _decode_feature_matrix(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(encoded, np.float16)[0].reshape(len(encoded), -1)


@dataclass(frozen=True)
class Classifier:
    """A binary classifier: prior log odds, plus calibrated weights and pseudo-label counts per view."""

    weights: dict[str, np.ndarray]
    prior_logit: float
    pseudo_labels: dict[str, int]

    def chances(self, views: dict[str, np.ndarray]) -> np.ndarray:
        logits = (
            compute_logits(views[view], weights)
            for view, weights in self.weights.items()
        )
        return sigmoid(
            self.prior_logit + sum(logit - self.prior_logit for logit in logits)
        )


@dataclass(frozen=True)
class QualityModel:
    """The "quality" and optional "toxic" classifiers, with their feature extraction settings."""

    classifiers: dict[str, Classifier]
    cues: tuple[bytes, ...]
    tag_columns: tuple[str, ...]

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        max_toxicity: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Add the probability `quality_score`, and `kept`, which is true if it reaches `threshold`.

        A model trained on toxicity also adds `toxic_score` and rejects rows above `max_toxicity`.

        Text that is null or has no words scores 0. A null tag is its own category. Every row is
        scored regardless of its id. Input columns are preserved unless an output has the same name.
        """
        classifiers, cues = self.classifiers, self.cues

        @F.arrow_udf("array<double>")
        def predict_proba(texts: pa.Array, tags: pa.Array) -> pa.Array:
            batch_probs = [np.empty(0)]
            for batch in rebatch_by_text_size(
                [pa.record_batch({"text": texts, "tags": tags})], SLICE_BYTES
            ):
                views, has_words = _extract_views(batch, cues)
                label_probs = [
                    has_words * clf.chances(views) for clf in classifiers.values()
                ]
                batch_probs.append(np.column_stack(label_probs).ravel())
            offsets = np.arange(len(texts) + 1) * len(classifiers)
            return pa.ListArray.from_arrays(offsets, np.concatenate(batch_probs))

        # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for a downstream filter.
        probs = predict_proba.asNondeterministic()(
            *_input_columns(text_column, self.tag_columns)
        )
        scores = {
            f"{label}_score": F.col("chances")[i] for i, label in enumerate(classifiers)
        }
        is_kept = scores["quality_score"] >= threshold
        if "toxic" in classifiers:
            is_kept &= scores["toxic_score"] <= max_toxicity
        return restore_columns(
            with_passthrough_columns(docs, chances=probs), docs, **scores, kept=is_kept
        )


def _select_pseudo_labels(
    features: DataFrame,
    weights: dict[str, np.ndarray],
    labelled_ids: np.ndarray,
    confidence: float,
    quotas: Sequence[int],
) -> pa.Table:
    """Select each view's most confident predictions as training rows for the other view (`learner`).

    `quotas` gives the maximum number of rows for labels 0 and 1. Documents in `labelled_ids` are
    skipped, as are those where the learner predicts the opposite label with at least `confidence`.
    """
    min_margin = np.log(confidence / (1 - confidence))

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            is_unlabelled = ~np.isin(ids, labelled_ids)
            # Round off floating-point noise, which depends on a row's position in its batch.
            logits = {
                v: compute_logits(_decode_feature_matrix(batch[v]), weights[v]).round(9)
                for v in VIEWS
            }
            for teacher, learner in (VIEWS, VIEWS[::-1]):
                for label, sign in enumerate((-1, 1)):
                    margins = sign * logits[teacher]
                    has_conflict = sign * logits[learner] <= -min_margin
                    eligible = np.flatnonzero(
                        is_unlabelled & (margins >= min_margin) & ~has_conflict
                    )
                    top_indices = eligible[
                        np.lexsort((ids[eligible], -margins[eligible]))[: quotas[label]]
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": ids[top_indices],
                            "label": np.full(len(top_indices), label, np.int32),
                            "features": batch[learner].take(top_indices),
                            "learner": pa.repeat(learner, len(top_indices)),
                            "margin": margins[top_indices],
                        }
                    )

    schema = "doc_id long, label int, features binary, learner string, margin double"
    candidates_df = features.mapInArrow(select_candidates, schema)
    group_keys = ["learner", "label"]
    order_by = [F.desc("margin"), "doc_id"]
    salted_df = candidates_df.withColumn("heat", F.spark_partition_id() % HEATS)
    partial_top_k_df = top_k_per_group(
        salted_df, [*group_keys, "heat"], order_by, max(quotas)
    )
    top_k_df = top_k_per_group(partial_top_k_df, group_keys, order_by, max(quotas))
    selected = top_k_df.filter(
        F.col("place") <= F.lit(list(quotas))[F.col("label")]
    ).toArrow()
    return selected.sort_by([("label", "ascending"), ("place", "ascending")])


def _log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _fit_view(train_set: pa.Table) -> np.ndarray:
    """Fit a view's weights, regularized towards the class prior so unfamiliar text adds no evidence."""
    features = _decode_feature_matrix(train_set["features"])
    labels = train_set["label"].to_numpy()
    prior_weights = np.append(np.zeros(features.shape[1]), _log_odds(labels))
    return fit_logistic(features, labels, L2_PENALTY, prior_weights)


def _calibrate_weights(
    weights: np.ndarray, held_out: pa.Table, view: str
) -> np.ndarray:
    """Apply Platt scaling: fit a slope and intercept for the view's logit and fold them into `weights`."""
    if not held_out.num_rows:
        return weights
    logits = compute_logits(_decode_feature_matrix(held_out[view]), weights)[:, None]
    labels = held_out["label"].to_numpy()
    identity = np.array([1.0, 0.0])
    slope, intercept = fit_logistic(logits, labels, CALIBRATION_L2_PENALTY, identity)
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _sample_labels(
    inputs_df: DataFrame, labels: DataFrame, size: int, seed: int
) -> pa.Table:
    """Sample labels for up to `size` documents, adding a deterministic rank (`place`) and `held_out`.

    A label is null if the document's rows conflict or none of them is 0 or 1.
    """
    label_names = labels.columns[1:]

    def resolve_label(name: str) -> Column:
        valid_label = F.when(F.col(name).isin(0, 1), F.col(name))
        return F.when(
            F.min(valid_label) == F.max(valid_label), F.min(valid_label)
        ).alias(name)

    resolved_df = (
        labels.groupBy("doc_id")
        .agg(*map(resolve_label, label_names))
        .dropna("all", subset=label_names)
    )
    matched = materialize(
        resolved_df.join(inputs_df, "doc_id", "left_semi"), "quality-labels"
    )
    sample_df = bounded_sample(matched.rows, "doc_id", size, matched.rows.count(), seed)
    sample = sample_df.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).toArrow()
    matched.release()
    # Sort by label to stratify the split, so every class holds out the same fraction for calibration.
    ordered = sample.sort_by(
        [(name, "ascending") for name in (*label_names, "draw")]
    ).drop_columns("draw")
    ranks = np.arange(1, ordered.num_rows + 1)
    is_held_out = pa.array(ranks % CALIBRATION_EVERY == 0)
    return ordered.append_column("place", pa.array(ranks)).append_column(
        "held_out", is_held_out
    )


def _learn_toxic_cues(
    inputs_df: DataFrame, sample_df: DataFrame, max_cues: int
) -> tuple[bytes, ...]:
    """Learn toxicity cue words from the training split; return none unless it has both classes."""
    train_df = sample_df.filter("toxic IS NOT NULL AND NOT held_out")
    toxic_rate = train_df.agg(F.avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return ()
    labelled_df = inputs_df.join(F.broadcast(train_df), "doc_id").selectExpr(
        "text", "toxic AS label"
    )
    return learn_cue_stems(labelled_df, toxic_rate, max_cues)


def _with_views(sample_df: DataFrame, features: DataFrame) -> pa.Table:
    """Join both views to the sampled documents that have words, deduplicated and sorted by `place`."""
    views = F.min(F.struct(*VIEWS)).alias("views")
    joined_df = (
        features.join(F.broadcast(sample_df), "doc_id")
        .groupBy(*sample_df.columns)
        .agg(views)
    )
    return joined_df.select(*sample_df.columns, "views.*").toArrow().sort_by("place")


def _run_co_training_rounds(
    features: DataFrame,
    sample: pa.Table,
    exchanges: int,
    quotas: Sequence[int],
    confidence: float,
) -> tuple[dict[str, np.ndarray], dict[str, int]]:
    """Run up to `exchanges` rounds and return each view's calibrated weights and pseudo-label count."""
    is_held_out = sample["held_out"].to_numpy()
    seed_set = sample.filter(~is_held_out)
    held_out = sample.filter(is_held_out)
    train_sets = {
        view: pa.table({"label": seed_set["label"], "features": seed_set[view]})
        for view in VIEWS
    }
    weights = {view: _fit_view(train_sets[view]) for view in VIEWS}
    labelled_ids = sample["doc_id"].to_numpy()
    for _ in range(exchanges):
        pseudo_labels = _select_pseudo_labels(
            features, weights, labelled_ids, confidence, quotas
        )
        if not pseudo_labels.num_rows:
            break
        labelled_ids = np.append(labelled_ids, pseudo_labels["doc_id"].to_numpy())
        for view in VIEWS:
            new_rows = pseudo_labels.filter(pseudo_labels["learner"].to_numpy() == view)
            train_sets[view] = pa.concat_tables(
                [train_sets[view], new_rows.select(["label", "features"])]
            )
            weights[view] = _fit_view(train_sets[view])
    calibrated = {
        view: _calibrate_weights(weights[view], held_out, view) for view in VIEWS
    }
    return calibrated, {
        view: train_sets[view].num_rows - seed_set.num_rows for view in VIEWS
    }


def _train_classifier(
    features: DataFrame,
    sample: pa.Table,
    exchanges: int,
    per_exchange: int,
    confidence: float,
) -> Classifier:
    """Train a classifier on the sample's `label`. With fewer than two classes, it predicts the prior."""
    if sample["label"].null_count:
        sample = sample.filter(sample["label"].is_valid())
    labels = sample["label"].to_numpy()
    prior = _log_odds(labels)
    weights = {}
    pseudo_label_counts = {}
    if 0 < labels.sum() < len(labels):
        quotas = [
            int(n) for n in np.ceil(sigmoid(np.array([-prior, prior])) * per_exchange)
        ]
        weights, pseudo_label_counts = _run_co_training_rounds(
            features, sample, exchanges, quotas, confidence
        )
    return Classifier(weights, prior, pseudo_label_counts)


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    tag_columns: Sequence[str] = ("source", "lang"),
    max_labelled: int = 10_000,
    exchanges: int = 3,
    per_exchange: int = 500,
    confidence: float = 0.9,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    toxic_column: str | None = None,
    max_cues: int = 2_000,
) -> QualityModel:
    """Train a quality model on `labels` (id, and 1 for good or 0 for bad) and the unlabelled documents.

    The classifiers are fitted on at most `max_labelled` labelled documents, plus `per_exchange`
    pseudo-labelled ones per view in each of `exchanges` rounds. These are selected from the whole
    corpus, in the labels' class ratio, among predictions with a probability of at least `confidence`.

    `toxic_column` optionally names a second label, 1 for toxic and 0 for non-toxic. The content view
    then also uses up to `max_cues` toxicity cue words learned from the labelled documents.

    Null, conflicting and unmatched labels are ignored, as are documents with no id or no words.
    Labelled documents are deduplicated by id. If only one class is labelled, every text is assigned
    that class; with no labels, every text scores 0.5 and is kept.
    """
    doc_id = F.col(id_column).cast("long").alias("doc_id")
    inputs_df = docs.select(doc_id, *_input_columns(text_column, tag_columns)).filter(
        "doc_id IS NOT NULL"
    )
    column_mapping = {"quality": label_column, "toxic": toxic_column}
    label_exprs = {
        name: F.col(column).cast("int")
        for name, column in column_mapping.items()
        if column
    }
    labels_df = labels.select(
        doc_id, *(label.alias(name) for name, label in label_exprs.items())
    )
    sample_df = docs.sparkSession.createDataFrame(
        _sample_labels(inputs_df, labels_df, max_labelled, seed)
    )
    cues = _learn_toxic_cues(inputs_df, sample_df, max_cues) if toxic_column else ()

    schema = "doc_id long, content binary, metadata binary"
    features = materialize(
        inputs_df.mapInArrow(partial(_serialize_views, cues), schema), "quality-views"
    )
    sample = _with_views(sample_df, features.rows)
    train = partial(
        _train_classifier,
        exchanges=exchanges,
        per_exchange=per_exchange,
        confidence=confidence,
    )
    classifiers = {
        name: train(features.rows, sample.append_column("label", sample[name]))
        for name in label_exprs
    }
    features.release()
    del sample
    release_memory()
    return QualityModel(classifiers, cues, tuple(tag_columns))
