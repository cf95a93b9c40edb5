"""Packing documents into as few training sequences as possible, splitting only oversized ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icelane.llm.bin_completion import pack_lengths
from icelane.llm.shared.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    release_memory,
    rebatch_by_text_size,
    to_binary,
)
from icelane.llm.shared.frames import (
    with_passthrough_columns,
    select_id_and_text,
    restore_columns,
    materialize,
)
from icelane.llm.shared.tokenizer import SLICE_BYTES, broadcast_encoder

# Minimum search budget per shard, enough to solve most small cases optimally.
MIN_SEARCH_STEPS = 5000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids). Only documents longer than `capacity` are split.
    The first piece holds the remainder, and the others are full. `ids` is binary: little-endian
    unsigned 32-bit integers.

    Null text is treated as empty and yields only `end_id`. Every row produces its own pieces, even
    with a null or duplicate id. Other columns are ignored. Empty input returns an empty result.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            token_ids, offsets = encoder.value.encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = lengths_to_row_indices(piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary(
                        token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        tokenize_and_split, schema
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Pack one shard. Pieces of equal length are assigned to that length's slots in id order."""
    shard = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "copy")]
    )
    max_steps = max(MIN_SEARCH_STEPS, steps_per_piece * shard.num_rows)
    bins = pack_lengths(shard["length"].to_numpy(), capacity, max_steps)
    pieces_per_bin = np.array([len(lengths) for lengths in bins])
    lengths = np.concatenate(bins)
    bin_idx = lengths_to_row_indices(pieces_per_bin)
    shard_offsets = lengths_to_offsets(lengths)[:-1]
    offsets = (
        shard_offsets - shard_offsets[lengths_to_offsets(pieces_per_bin)[:-1]][bin_idx]
    )
    length_order = np.argsort(lengths, kind="stable")
    return pa.table(
        {
            "row": shard["row"],
            "copy": shard["copy"],
            "sequence_id": (shard["shard"][0].as_py() << 32) + bin_idx[length_order],
            "offset": offsets[length_order],
        }
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int = 16_384,
    steps_per_piece: int = 1,
) -> DataFrame:
    """Pack (doc_id, piece, length) rows into sequences, adding sequence_id, offset and copy.

    Pieces are hash-partitioned into shards of about `shard_pieces` rows, so each shard reflects the
    corpus's length distribution. Each shard is packed by bin completion using only the lengths,
    with a search budget of `steps_per_piece`. Every piece is assigned even if the search stops
    early, and no shard uses more sequences than best fit would. The result doesn't depend on input
    partitioning.

    Duplicate pieces are all packed, and `copy` numbers them from 0. Null ids are treated as one
    additional id. A length that is null or outside 1 to `capacity` raises ValueError. Other columns
    are preserved unless their names collide with an added column. Empty input returns an empty
    result.
    """
    keys = {name: F.col(name) for name in ("doc_id", "piece", "length")}
    rows = materialize(
        with_passthrough_columns(pieces, row=F.monotonically_increasing_id(), **keys),
        "pieces",
    ).rows
    has_valid_length = F.col("length").between(1, capacity)
    total, num_valid = rows.agg(F.count("*"), F.count_if(has_valid_length)).first()
    if num_valid < total:
        raise ValueError(
            f"{total - num_valid} pieces have no length from 1 to {capacity}"
        )

    def assign_sequences(shard: pa.Table) -> pa.Table:
        release_memory()
        return _pack_shard(shard, capacity, steps_per_piece)

    num_shards = max(1, -(-total // shard_pieces))
    copy_index = (
        F.row_number().over(
            Window.partitionBy("doc_id", "piece").orderBy("length", "row")
        )
        - 1
    )
    assignments = (
        rows.select("row", *keys, copy_index.alias("copy"))
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("doc_id", "piece", "copy"), num_shards).cast("int"),
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            assign_sequences, "row long, copy int, sequence_id long, offset long"
        )
    )
    output_columns = {name: F.col(name) for name in ("sequence_id", "offset", "copy")}
    return restore_columns(rows.join(assignments, "row"), pieces, **output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus `doc_ids` and `lengths` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            token_ids.alias("ids"),
        )
    )
