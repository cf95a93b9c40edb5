"""Queries that run each corpus operator with production settings on a full table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.llm.chat import format_chats
from icelane.llm.embedding_dedup import cluster_duplicate_embeddings
from icelane.llm.jaccard import cluster_near_duplicates
from icelane.llm.language_model import score_documents
from icelane.llm.line_dedup import remove_duplicate_chunks
from icelane.llm.mixing import plan_mix
from icelane.llm.neighbours import find_nearest_neighbours
from icelane.llm.packing import tokenize_into_pieces, pack_pieces
from icelane.llm.quality import QualityModel, co_train
from icelane.llm.shared.tokenizer import resolve_tokenizer_path
from icelane.llm.token_files import read_token_files, write_token_files
from icelane.sources.filesystem import Location, join_path, new_working_folder

SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE into pieces that fit a sequence, and checksum each piece."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model, including a toxicity classifier if `labels` has a `toxic` column."""
    return co_train(
        docs, labels, toxic_column="toxic" if "toxic" in labels.columns else None
    )


def formatted_chats(spark: SparkSession, folder: Location) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer conversations."""
    return format_chats(read_corpus_table(spark, folder, "conversations"))


def token_file_digests(spark: SparkSession, folder: Location) -> DataFrame:
    """Round-trip all documents through token files and return their offsets, lengths and checksums."""
    output_folder = new_working_folder(spark, "token-files")
    docs = read_corpus_table(spark, folder, "documents")
    write_token_files(
        docs, output_folder, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return read_token_files(spark, output_folder).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def packed_sequences(spark: SparkSession, folder: Location) -> DataFrame:
    """Pack all document pieces into 2048-token sequences and return each piece's position."""
    pieces = build_training_pieces(read_corpus_table(spark, folder, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Score every document with a trigram language model trained on 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(
        read_corpus_table(spark, folder, "documents"), held_out, order=3
    )


def embedding_neighbours(spark: SparkSession, folder: Location) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def deduplicated_lines(spark: SparkSession, folder: Location) -> DataFrame:
    """Deduplicate passages by removing from each document those that occur earlier in the corpus."""
    return remove_duplicate_chunks(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the number of words taken from each document for a data mix the size of the corpus."""
    plan = plan_mix(
        read_corpus_table(spark, folder, "documents"), SOURCE_WEIGHTS, max_epochs=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's quality score, toxicity score (if labelled) and `kept` flag."""
    docs = read_corpus_table(spark, folder, "documents")
    model = train_quality_model(docs, read_corpus_table(spark, folder, "labels"))
    score_columns = (f"{label}_score" for label in model.classifiers)
    return model.score(docs).select("doc_id", *score_columns, "kept")


def embedding_duplicates(spark: SparkSession, folder: Location) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return cluster_duplicate_embeddings(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.95
    )


def text_duplicates(spark: SparkSession, folder: Location) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)
