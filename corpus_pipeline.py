"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are materialized as Parquet
in the shared directory, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.llm.jaccard import drop_near_duplicates
from icelane.llm.line_dedup import has_words, remove_duplicate_chunks
from icelane.llm.mixing import explode_copies, plan_mix
from icelane.llm.packing import pack_pieces
from icelane.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    train_quality_model,
    build_training_pieces,
)
from icelane.llm.shared.frames import materialize
from icelane.session import build_session

# Output columns of every stage except the last. Empty input produces empty output.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk, toxic, null and empty texts using the co-trained classifier.

    Every row is scored on its full text, including duplicates and rows with a null id or tag.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.score(docs).filter("kept").select(*COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, update n_chars and drop documents left without words.

    Each passage is retained in the document with the smallest id. Null or empty texts and rows
    with a null id pass through unchanged. Duplicate rows are treated as a single document.
    """
    has_removed_lines = F.col("removed_lines") > 0
    deduped_df = remove_duplicate_chunks(docs.select(*COLUMNS))
    return (
        deduped_df.filter(~has_removed_lines | has_words(F.col("text")))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping all rows with the smallest id in each near-duplicate cluster.

    Rows with a null id, null text or no words are not clustered and pass through unchanged.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights. Copies keep their doc_id.

    A null source is treated as its own source. Texts without words are dropped, and duplicate rows
    are each included in sampling.
    """
    mix_plan = plan_mix(docs.select(*COLUMNS), SOURCE_WEIGHTS, max_epochs=3)
    return explode_copies(mix_plan).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document copy, with its token ids and sequence position.

    A null text yields only the end token. `copy` distinguishes pieces from rows that share an id.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for stage_name, stage_fn in STAGES:
        stage_output = materialize(stage_fn(spark, docs, sf_dir), stage_name)
        if previous_output is not None:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder of the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)
