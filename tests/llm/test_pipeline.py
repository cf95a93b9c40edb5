"""End-to-end corpus pipeline tests. All injected documents, including the junk, are synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from icelane.llm import __main__ as command_line
from icelane.llm.queries import read_corpus_table
from tests.llm.support import (
    as_bytes,
    make_df,
    read_stored_rows,
    encode_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_packing import expected_unpadded_sequences

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL, COPY, NEAR_COPY, QUOTING, JUNK, NULLS, EMPTY, LONG = range(10**6, 10**6 + 8)


def load_documents_with_test_cases(sample_dir):
    """Load the sample documents and append synthetic ones built from the clean documents' words.

    Return all rows, the ids of the clean sample documents, and the generated lines.
    """
    rows = read_stored_rows(sample_dir, "documents", *corpus_pipeline.COLUMNS)
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    words = [
        word
        for row in rows
        if row[0] in clean_ids and row[2] == "en"
        for word in row[1].split()
    ]
    rng = Random(1)
    lines = [" ".join(rng.choices(words, k=90)) for _ in range(130)]
    texts = {
        ORIGINAL: "\n".join(lines[:5]),
        COPY: "\n".join(lines[:5]),
        NEAR_COPY: " ".join(lines[:5]) + " the",
        QUOTING: "\n".join([lines[5], lines[2], lines[6]]),
        JUNK: "deal " * 300,
        EMPTY: "",
        LONG: "\n".join(lines[10:]),
        None: lines[7],
    }
    synthetic_rows = [
        (doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()
    ]
    return [*rows, *synthetic_rows, synthetic_rows[0], (NULLS,)], clean_ids, lines


@pytest.fixture(scope="module")
def stages(spark, small_sample, tmp_path_factory):
    """Return each stage's output dtypes and rows, adding conflicting columns to every input."""
    output_dir = tmp_path_factory.mktemp("stages")
    results = {}
    docs = make_df(
        spark, DOCUMENT_SCHEMA, load_documents_with_test_cases(small_sample)[0]
    )
    for name, run_stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(
            docs, "kept", "removed_lines", "component_id", "copies", "length"
        )
        run_stage(spark, input_df, small_sample).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results[name] = docs.dtypes, docs.collect()
    return results


def doc_ids_after_stage(stages, stage_name):
    return {row.doc_id for row in stages[stage_name][1]}


def test_intermediate_stages_preserve_document_schema(spark, small_sample, stages):
    *intermediate_outputs, _ = stages.values()
    for dtypes, rows in intermediate_outputs:
        assert dtypes == read_corpus_table(spark, small_sample, "documents").dtypes
        assert all(row.n_chars == len(row.text) for row in rows)


def test_quality_filter_drops_junk_and_keeps_clean_documents(small_sample, stages):
    kept_ids = doc_ids_after_stage(stages, "quality_classifier")
    clean_ids = load_documents_with_test_cases(small_sample)[1]
    assert kept_ids >= {ORIGINAL, COPY, NEAR_COPY, QUOTING, LONG, None}
    assert not kept_ids & {JUNK, NULLS, EMPTY} and len(
        kept_ids & clean_ids
    ) >= 0.97 * len(clean_ids)


def test_quality_filter_drops_most_fluent_but_toxic_documents(spark, sample):
    filtered_df = corpus_pipeline.filter_quality(
        spark, read_corpus_table(spark, sample, "documents"), sample
    )
    toxic_df = read_corpus_table(spark, sample, "labels").filter(
        "quality = 1 AND toxic = 1"
    )
    assert (
        toxic_df.join(filtered_df, "doc_id", "left_semi").count() < toxic_df.count() / 4
    )


def test_dedup_removes_duplicates_and_repeated_passages_and_keeps_original(
    small_sample, stages
):
    lines = load_documents_with_test_cases(small_sample)[2]
    assert {COPY, NEAR_COPY} & doc_ids_after_stage(stages, "line_dedup") == {NEAR_COPY}
    texts = {row.doc_id: row.text for row in stages["ngram_jaccard_join"][1]}
    assert NEAR_COPY not in texts and texts[ORIGINAL] == "\n".join(lines[:5])
    assert texts[QUOTING] == "\n".join(lines[5:7]) and texts[None] == lines[7]


def test_mixing_upsamples_some_documents_and_preserves_corpus_size(stages):
    before, after = (
        Counter(stages[name][1]) for name in ("ngram_jaccard_join", "source_mixing")
    )
    assert after.keys() < before.keys()
    assert max(count / before[row] for row, count in after.items()) == 3
    word_counts = [
        sum(len(split_words(row.text)) for row in rows.elements())
        for rows in (before, after)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.2)


def test_packing_preserves_all_tokens_of_every_mixed_copy(stages):
    pieces = stages["best_fit_packing"][1]
    expected_unpadded_sequences(pieces, 2048)
    copy_counts = Counter(stages["source_mixing"][1])
    token_ids = {
        row.doc_id: encode_text("byte_bpe_50k.json", row.text, 0) for row in copy_counts
    }
    packed_token_counts = Counter()
    for piece in pieces:
        assert piece.ids == as_bytes(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        row.doc_id: count * len(token_ids[row.doc_id])
        for row, count in copy_counts.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns


def test_cli_writes_job_output(spark, small_sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "mix")
    command_line.main(["source_mix", "--input", small_sample, "--output", output_path])
    docs = read_corpus_table(spark, small_sample, "documents")
    assert spark.read.parquet(output_path).count() == docs.count()
