"""Binary storage for token ids with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so all
frames share one dictionary, trained on serialized id arrays. Folder layout:

    dictionary.zstd   the shared dictionary
    shards/*.bin      a header (magic, bytes per id, SHA-256 of the dictionary), then the frames
    index/            Parquet: doc_id, start, n_tokens, file, offset, n_bytes, dictionary_hash

Shards and their frames are sorted by ascending doc_id. Each task attempt writes to a unique file
name, and the index is committed last and references only complete files. A lost executor can
therefore leave an orphaned file, but cannot corrupt the corpus.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import struct
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.llm.shared.arrays import (
    lengths_to_offsets,
    run_length_encode,
    rebatch_by_text_size,
    to_binary,
)
from icelane.llm.shared.frames import bounded_sample, select_id_and_text, materialize
from icelane.llm.shared.prefix_sums import with_exclusive_prefix_sum
from icelane.llm.shared.tokenizer import SLICE_BYTES, broadcast_encoder, load_encoder
from icelane.session import get_parallelism
from icelane.sources import filesystem
from icelane.sources.filesystem import Location

MAGIC = b"TOKZSTD1"
HEADER_FORMAT = "<8sB32s"
COMPRESSION_LEVEL = 3

# The dictionary targets short documents, so it is trained on texts of at most this many bytes.
SHORT_TEXT_BYTES = 4096
TOKENS_PER_READ = 1 << 20

_INDEX_SCHEMA = (
    "doc_id long, n_tokens long, shard int, file string, offset long, n_bytes long"
)


class CorruptTokenFileError(ValueError):
    """Raised when a shard is malformed or does not match the folder's dictionary or index."""


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary of at most `max_bytes`; with too few samples, use them as is."""
    try:
        dictionary = zstandard.train_dictionary(
            max_bytes, samples, k=256, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return (MAGIC + b"".join(samples))[:max_bytes]
    return dictionary.as_bytes()


def write_token_files(
    docs_df: DataFrame,
    folder: Location,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 110 << 10,
    sample_docs: int = 1024,
    shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, write to a new `folder`, and return its index.

    The dictionary is trained on at most `sample_docs` short documents. `shards` defaults to the
    session's parallelism. The folder must be writable through Arrow from every executor.

    Null texts are treated as empty and encode to just `end_id`. Rows are not deduplicated: null ids
    sort first, and rows with the same id are ordered by text. Other columns are ignored.
    An empty input produces a folder with an empty index.
    """
    spark = docs_df.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = filesystem.qualify_path(spark, folder)
    texts_df = select_id_and_text(docs_df, id_column, text_column)

    driver_encoder = load_encoder(tokenizer_path)
    id_dtype = np.dtype(
        "<u2" if max(driver_encoder.largest_id, end_id) < 1 << 16 else "<u4"
    )
    short_texts_df = texts_df.filter(F.octet_length("text") <= SHORT_TEXT_BYTES)
    sample = bounded_sample(
        short_texts_df, "doc_id", sample_docs, short_texts_df.count(), seed=0
    ).toArrow()
    ids, offsets = driver_encoder.encode(sample["text"].combine_chunks(), end_id)
    training_samples = [
        ids[start:end].astype(id_dtype).tobytes()
        for start, end in zip(offsets, offsets[1:])
    ]
    dictionary = train_dictionary(training_samples, dictionary_bytes)
    digest = hashlib.sha256(dictionary).digest()

    fs, path = _resolve_filesystem(uri)
    fs.create_dir(f"{path}/shards")
    with fs.open_output_stream(f"{path}/dictionary.zstd", compression=None) as stream:
        stream.write(dictionary)
    encoder = broadcast_encoder(spark, tokenizer_path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resized_batches = rebatch_by_text_size(batches, SLICE_BYTES)
        first_batch = next(resized_batches, None)
        if first_batch is None:
            return
        with closing(_ShardWriter(uri, dictionary, id_dtype)) as writer:
            for batch in itertools.chain([first_batch], resized_batches):
                yield writer.add(
                    batch["doc_id"], *encoder.value.encode(batch["text"], end_id)
                )

    partitioned_df = texts_df.repartitionByRange(
        shards or get_parallelism(spark), "doc_id"
    )
    entries_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, _INDEX_SCHEMA
    )
    entries_table = materialize(entries_df, "token-entries")
    encoder.unpersist()
    index_df = (
        with_exclusive_prefix_sum(
            entries_table.rows, "n_tokens", [], ["shard"], ["offset"], "start"
        )
        .select("doc_id", "start", "n_tokens", "file", "offset", "n_bytes")
        .withColumn("dictionary_hash", F.lit(digest.hex()))
    )
    index_df.write.parquet(filesystem.join_path(folder, "index"))
    entries_table.release()
    return read_index(spark, folder)


class _ShardWriter:
    """Appends compressed frames to a new shard file for the current task attempt."""

    def __init__(self, uri: str, dictionary: bytes, id_dtype: np.dtype):
        fs, path = _resolve_filesystem(uri)
        self._shard = TaskContext.get().partitionId()
        self._name = f"shards/{self._shard:06d}-{uuid.uuid4().hex}.bin"
        self._id_type = id_dtype
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        self._out = fs.open_output_stream(f"{path}/{self._name}", compression=None)
        digest = hashlib.sha256(dictionary).digest()
        header = struct.pack(HEADER_FORMAT, MAGIC, id_dtype.itemsize, digest)
        self._position = self._out.write(header)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Write a batch of documents and return their index entries."""
        token_ids = token_ids.astype(self._id_type)
        frames = [
            self._compressor.compress(token_ids[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        frame_sizes = np.array([len(frame) for frame in frames])
        frame_offsets = self._position + lengths_to_offsets(frame_sizes)[:-1]
        self._position += self._out.write(b"".join(frames))
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "shard": np.full(len(frames), self._shard, np.int32),
                "file": pa.repeat(self._name, len(frames)),
                "offset": frame_offsets,
                "n_bytes": frame_sizes,
            }
        )

    def close(self) -> None:
        self._out.close()


class TokenReader:
    """Reads documents by index entry, either in a Spark task or in a training job without Spark."""

    def __init__(self, uri: str):
        self._system, self._path = _resolve_filesystem(uri)
        with self._system.open_input_file(f"{self._path}/dictionary.zstd") as source:
            dictionary = source.read()
        self._digest = hashlib.sha256(dictionary).digest()
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def document(self, entry: Mapping) -> np.ndarray:
        """Read one document's token ids using its index entry's `file`, `offset` and `n_bytes`."""
        return self.consecutive(
            entry["file"], entry["offset"], np.array([entry["n_bytes"]])
        )[0]

    def consecutive(
        self, file: str, offset: int, frame_sizes: np.ndarray
    ) -> list[np.ndarray]:
        """Fetch the token ids of contiguous documents in a single read."""
        header_size = struct.calcsize(HEADER_FORMAT)
        with self._system.open_input_file(f"{self._path}/{file}") as source:
            header = source.read(header_size).ljust(header_size)
            data = memoryview(source.read_at(int(frame_sizes.sum()), offset))
        magic, bytes_per_id, digest = struct.unpack(HEADER_FORMAT, header)
        if (magic, digest) != (MAGIC, self._digest):
            raise CorruptTokenFileError(
                f"{file} was not written with this folder's dictionary"
            )
        frame_offsets = lengths_to_offsets(frame_sizes)
        try:
            frames = [
                self._decompressor.decompress(data[start:end])
                for start, end in zip(frame_offsets, frame_offsets[1:])
            ]
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"{file} is damaged after byte {offset}"
            ) from error
        return [np.frombuffer(frame, f"<u{bytes_per_id}") for frame in frames]


def read_index(spark: SparkSession, folder: Location) -> DataFrame:
    return spark.read.parquet(filesystem.join_path(folder, "index"))


def _batch_contiguous_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted index entries into contiguous batches of bounded size, one per read."""
    file_codes = entries["file"].dictionary_encode().indices.to_numpy()
    offsets = entries["offset"].to_numpy()
    sizes = entries["n_bytes"].to_numpy()
    block_ids = entries["start"].to_numpy() // TOKENS_PER_READ
    is_boundary = (
        (np.diff(file_codes) != 0)
        | (np.diff(offsets) != sizes[:-1])
        | (np.diff(block_ids) != 0)
    )
    _, lengths = run_length_encode(lengths_to_offsets(is_boundary))
    for start, length in zip(lengths_to_offsets(lengths), lengths):
        yield entries.slice(start, length)


def read_token_files(
    spark: SparkSession, folder: Location, predicate: Column | None = None
) -> DataFrame:
    """Read documents as (doc_id, start, ids), optionally filtering the index by `predicate`.

    `ids` is binary: little-endian unsigned 32-bit integers, regardless of the stored width.
    """
    uri = filesystem.qualify_path(spark, folder)
    index_df = read_index(spark, folder)
    filtered_df = (index_df if predicate is None else index_df.filter(predicate)).drop(
        "dictionary_hash"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenReader(uri)
        for entries in itertools.chain.from_iterable(
            map(_batch_contiguous_entries, batches)
        ):
            file = entries["file"][0].as_py()
            offset = entries["offset"][0].as_py()
            id_arrays = reader.consecutive(file, offset, entries["n_bytes"].to_numpy())
            lengths = np.array([len(ids) for ids in id_arrays])
            if not np.array_equal(lengths, entries["n_tokens"].to_numpy()):
                raise CorruptTokenFileError(f"{file} doesn't match the index")
            ids = to_binary(
                np.concatenate(id_arrays).astype("<u4"), lengths_to_offsets(lengths)
            )
            yield entries.select(["doc_id", "start"]).append_column("ids", ids)

    partitioned_df = filtered_df.repartition(
        get_parallelism(spark), F.expr(f"start DIV {TOKENS_PER_READ}")
    )
    sorted_df = partitioned_df.sortWithinPartitions("start")
    return sorted_df.mapInArrow(read_partition, "doc_id long, start long, ids binary")
