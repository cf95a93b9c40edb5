"""Corpus-wide occurrence counts for the n-grams of each document.

Joining one row per token to a count table would shuffle many times the corpus size and skew on the
most frequent word. Instead, documents are grouped into blocks of a few megabytes. Each block
pre-aggregates its n-grams and sends every distinct key once, to the shard that owns its key range.
The shard sums the counts and returns the totals in request order, so responses can omit the keys.
A key reaches its shard at most once per block, regardless of its frequency.

Keys are 64-bit hashes. With a trillion distinct n-grams, one in twenty million has a hash collision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icelane.llm.shared.arrays import (
    from_binary,
    lengths_to_offsets,
    release_memory,
    run_length_encode,
    rebatch_by_text_size,
    to_binary,
)
from icelane.llm.shared.frames import materialize
from icelane.llm.shared.words import TokenizedTexts
from icelane.operators.keyed import union_all
from icelane.session import get_parallelism

BLOCK_BYTES = 8 << 20
WORDS_PER_SHARD = 2_000_000

# Counts are encoded as one byte each; at or above this value, the full count is in an overflow list.
OVERFLOW_COUNT = 255

_BLOCKS_SCHEMA = """doc_ids array<long>, counted array<boolean>, lengths array<long>, vocabulary binary,
    codes binary, words long, counted_words long, counted_docs long"""
_COUNT_REQUESTS_SCHEMA = (
    "block long, shard int, keys binary, small binary, large binary"
)
_COUNT_RESPONSES_SCHEMA = (
    "block long, shard int, small binary, large binary, distinct_keys long"
)


@dataclass(frozen=True)
class DocumentBlock:
    """A block of whole documents: their ids, `counted` mask, lengths in words and word hashes."""

    doc_ids: pa.Array
    counted: np.ndarray
    lengths: np.ndarray
    words: np.ndarray


# Returns a block's distinct keys in ascending order, and the block's partial count for each key.
BlockCounter = Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]]


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        is_counted = batch["counted"].to_numpy(zero_copy_only=False)
        # Byte-shuffle the codes: their high bytes are mostly zero and compress well when contiguous.
        byte_planes = words.codes.astype("<u4").view(np.uint8).reshape(-1, 4).T
        list_offsets = [0, batch.num_rows]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                "counted": pa.ListArray.from_arrays(list_offsets, batch["counted"]),
                "lengths": pa.ListArray.from_arrays(list_offsets, words.lengths),
                "vocabulary": [words.vocabulary_hashes().tobytes()],
                "codes": [zstandard.compress(byte_planes.tobytes(), 1)],
                "words": [len(words.codes)],
                "counted_words": [int(words.lengths[is_counted].sum())],
                "counted_docs": [int(is_counted.sum())],
            }
        )


def _decode_block(blocks: pa.RecordBatch | pa.Table, row_index: int) -> DocumentBlock:
    byte_planes = np.frombuffer(
        zstandard.decompress(blocks["codes"][row_index].as_py()), np.uint8
    )
    codes = np.ascontiguousarray(byte_planes.reshape(4, -1).T).view("<u4").ravel()
    return DocumentBlock(
        doc_ids=blocks["doc_ids"][row_index].values,
        counted=blocks["counted"][row_index].values.to_numpy(zero_copy_only=False),
        lengths=blocks["lengths"][row_index].values.to_numpy(),
        words=np.frombuffer(blocks["vocabulary"][row_index].as_py(), np.uint64)[codes],
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= OVERFLOW_COUNT)
    return {
        "small": to_binary(
            np.minimum(counts, OVERFLOW_COUNT).astype(np.uint8), offsets
        ),
        "large": to_binary(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = from_binary(table["small"], np.uint8)[0].astype(np.int64)
    counts[counts == OVERFLOW_COUNT] = from_binary(table["large"], np.int64)[0]
    return counts


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Sum one shard's counts by key. The first row also holds the number of keys with a nonzero total."""
    keys, offsets = from_binary(questions["keys"], np.uint64)
    counts = _unpack_counts(questions)
    order = np.argsort(keys)
    _, requests_per_key = run_length_encode(keys[order])
    totals = np.add.reduceat(counts[order], lengths_to_offsets(requests_per_key)[:-1])
    counts[order] = np.repeat(totals, requests_per_key)
    distinct_counts = np.zeros(questions.num_rows, np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    routing_columns = {"block": questions["block"], "shard": questions["shard"]}
    return pa.table(
        {
            **routing_columns,
            **_pack_counts(counts, offsets),
            "distinct_keys": distinct_counts,
        }
    )


class BlockedCorpus:
    """Documents (doc_id, counted, text), ASCII-lowercased, tokenized and materialized as blocks.

    Materializing the blocks ensures that a retried task reads the same block that sent the requests.
    """

    def __init__(self, docs: DataFrame):
        blocks = docs.mapInArrow(_encode_blocks, _BLOCKS_SCHEMA)
        self._tables = [
            materialize(
                blocks.withColumn("block", F.monotonically_increasing_id()), "words"
            )
        ]
        self._blocks = self._tables[0].rows
        sums = (F.sum(name) for name in ("words", "counted_words", "counted_docs"))
        total_words, self.counted_words, self.counted_docs = (
            total or 0 for total in self._blocks.agg(*sums).first()
        )
        self._shards = max(
            get_parallelism(docs.sparkSession), -(-total_words // WORDS_PER_SHARD)
        )

    def totals(self, counter: BlockCounter) -> DataFrame:
        """Eagerly aggregate `counter` over all blocks. Pass the result to `map` or `distinct_keys`."""
        num_shards = self._shards

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, block_id in enumerate(batch["block"].to_numpy()):
                    keys, counts = counter(_decode_block(batch, row_index))
                    shard_ids, lengths = run_length_encode(
                        (keys >> 32) * np.uint64(num_shards) >> 32
                    )
                    offsets = lengths_to_offsets(lengths)
                    yield pa.record_batch(
                        {
                            "block": np.full(len(shard_ids), block_id),
                            "shard": shard_ids.astype(np.int32),
                            "keys": to_binary(keys, offsets),
                            **_pack_counts(counts, offsets),
                        }
                    )

        requests = self._blocks.mapInArrow(
            build_requests, _COUNT_REQUESTS_SCHEMA
        ).repartitionById(num_shards, "shard")
        responses = requests.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, _COUNT_RESPONSES_SCHEMA
        )
        self._tables.append(materialize(responses, "totals"))
        return self._tables[-1].rows

    @staticmethod
    def distinct_keys(totals: DataFrame) -> int:
        """Return the number of distinct keys with a nonzero total."""
        return totals.agg(F.sum("distinct_keys")).first()[0] or 0

    def map(
        self,
        totals: Sequence[DataFrame],
        func: Callable[[DocumentBlock, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and its keys' corpus-wide counts, one array per item in `totals`."""
        num_counters = len(totals)

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            counter_ids = responses["tally"].to_numpy()
            counts = [
                _unpack_counts(responses.filter(counter_ids == i))
                for i in range(num_counters)
            ]
            result = func(_decode_block(blocks, 0), counts)
            release_memory()
            return result

        responses = union_all(
            df.withColumn("tally", F.lit(i)) for i, df in enumerate(totals)
        )
        left, right = (
            df.repartition(self._shards, "block").groupBy("block")
            for df in (self._blocks, responses)
        )
        return left.cogroup(right).applyInArrow(process_block, schema)

    def release(self) -> None:
        """Release the materialized blocks and totals."""
        for table in self._tables:
            table.release()
