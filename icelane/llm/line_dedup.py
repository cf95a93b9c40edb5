"""Removing passages that repeat across a corpus, by content-defined chunks of lines.

A rolling hash runs over each two neighbouring line hashes, and a chunk starts wherever it has a
local minimum. A boundary thus depends only on the four lines around it: a shared passage is cut at
the same places in every document, however much stands before it. Chunks have two lines or more, and
three on average. A long line is a whole unwrapped paragraph, and counts as a chunk by itself too.

Each document is chunked within its own row, and only fingerprints are shuffled to find repeats.
Those chunks are then fetched and compared byte by byte. No join is keyed by a chunk, so a passage
may repeat any number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icelane.functions.series import evaluate_once
from icelane.llm.shared.frames import (
    with_passthrough_columns,
    restore_columns,
    materialize,
)

# `version` is a hash of the whole row, which keeps different rows under one id apart.
_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_COLUMNS = ["first_line", "last_line"]
_CHUNK_KEY = [*_DOCUMENT_KEY, *_SPAN_COLUMNS]


def has_words(text: Column) -> Column:
    """Whether a text holds anything but ASCII white space; false for null."""
    return F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def _hash_lines(text: Column) -> Column:
    """The number, hash and size of each line that isn't blank."""

    def describe(line: Column, number: Column) -> Column:
        facts = {
            "number": number,
            "hash": _line_hash(line),
            "bytes": F.octet_length(line),
        }
        return F.when(
            has_words(line), F.struct(*(v.alias(name) for name, v in facts.items()))
        )

    return F.array_compact(F.transform(F.split(text, "\n"), describe))


def _chunk_boundaries(lines: Column) -> Column:
    """The places in `lines` at which a chunk starts, and the place after the last line."""
    count = F.size(lines)

    def rolling(at: Column) -> Column:
        return F.when(
            (at > 0) & (at < count), F.xxhash64(lines[at - 1].hash, lines[at].hash)
        )

    def is_boundary(at: Column) -> Column:
        is_minimum = (rolling(at) < rolling(at - 1)) & (rolling(at) <= rolling(at + 1))
        return (at == 0) | (at == count) | is_minimum

    return F.filter(F.sequence(F.lit(0), count), is_boundary)


def _extract_chunks(
    docs: DataFrame, min_bytes: int, long_line_bytes: int | None
) -> DataFrame:
    """The place and fingerprint of every chunk that is large enough to be removed."""

    def is_large(chunk: Column) -> Column:
        size = F.aggregate(chunk.bytes, F.lit(0), lambda total, more: total + more)
        return (F.size(chunk) > 1) & (size >= min_bytes)

    def removable(lines: Column) -> Column:
        def cut(at: Column) -> Column:
            starts, ends = (F.slice(at, first, F.size(at) - 1) for first in (1, 2))
            return F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))

        chunks = F.filter(evaluate_once(_chunk_boundaries(lines), cut), is_large)
        if long_line_bytes is None:
            return chunks
        paragraphs = F.filter(lines, lambda line: line.bytes >= long_line_bytes)
        return F.concat(chunks, F.transform(paragraphs, lambda line: F.array(line)))

    chunk = F.explode(evaluate_once(_hash_lines(F.col("text")), removable))
    return docs.select(*_DOCUMENT_KEY, chunk.alias("lines")).select(
        *_DOCUMENT_KEY,
        F.array_min("lines.number").alias("first_line"),
        F.array_max("lines.number").alias("last_line"),
        F.xxhash64("lines.hash").alias("fingerprint"),
    )


def _with_spans(rows: DataFrame, version: Column, places: DataFrame) -> DataFrame:
    """Give the rows that have some of these `places` their `version` and a list of `spans`.

    The join needs every column for its key, so it reads the same shuffle of the rows whichever of
    them are used afterwards. The texts are thus shuffled once, for comparing and for cutting.
    """
    spans = F.sort_array(F.collect_set(F.struct(*_SPAN_COLUMNS)))
    listed = places.groupBy(F.col("doc_id").alias("owner"), "version").agg(
        spans.alias("spans")
    )
    is_own = (version == F.col("version")) & (F.col("doc_id") == F.col("owner"))
    return rows.join(listed, is_own, "left")


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """The places of the chunks whose fingerprint occurs more than once."""
    only_place = (F.min(name).alias(name) for name in _CHUNK_KEY)
    counted = chunks.groupBy("fingerprint").agg(F.count("*").alias("n"), *only_place)
    return chunks.select(*_CHUNK_KEY).join(
        counted.filter("n = 1"), _CHUNK_KEY, "left_anti"
    )


def _verify_duplicates(
    docs: DataFrame, suspects: DataFrame, keep_first: bool
) -> DataFrame:
    """The suspects whose very bytes occur elsewhere, apart from the occurrence that is kept.

    `docs` have the `spans` of their suspects.
    """

    def passages(lines: Column) -> Column:
        def passage(span: Column) -> Column:
            own = F.slice(
                lines, span.first_line + 1, span.last_line - span.first_line + 1
            )
            return span.withField("passage", F.array_join(own, "\n").cast("binary"))

        return F.transform("spans", passage)

    place = F.struct(*_CHUNK_KEY)
    fetched = F.when(
        F.isnotnull("spans"), evaluate_once(F.split("text", "\n"), passages)
    )
    equal_bytes = (
        docs.select(*_DOCUMENT_KEY, F.inline(fetched))
        .groupBy(F.xxhash64("passage"), "passage")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
    )
    kept = (
        equal_bytes
        if keep_first
        else equal_bytes.filter(F.col("first") == F.col("last"))
    )
    return suspects.join(kept.select("first.*"), _CHUNK_KEY, "left_anti")


def remove_duplicate_chunks(
    docs: DataFrame,
    min_bytes: int = 64,
    long_line_bytes: int | None = 200,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row, with the repeated chunks cut out of its text.

    Adds removed_lines, and removed_spans: the first and last line, from 0, of each removed chunk.
    Chunks under `min_bytes` may repeat by chance and stay. A single line is removed only if it has
    `long_line_bytes` or more; None leaves all single lines. With `keep_first`, the occurrence with
    the smallest id and line number stays. Repeats within one document count too. The short lines
    at a passage's edges stay where they share a chunk with other text.

    Lines end at line feeds. Blank lines make no chunks, and go only from inside a removed one. Null
    and empty texts, and rows with a null id, pass unchanged. Equal rows are one document and get
    the same result. Other columns are kept, unless they bear the name of an added one. An empty
    table gives an empty result.
    """
    rows = with_passthrough_columns(
        docs, doc_id=F.col(id_column), text=F.col(text_column)
    )
    names = zip(docs.columns, rows.columns)
    others = (carried for name, carried in names if name.lower() != text_column.lower())
    version = F.xxhash64("text", *(F.col(name).cast("string") for name in others))
    named = rows.filter("doc_id IS NOT NULL").withColumn("version", version)

    chunks = materialize(
        _extract_chunks(named, min_bytes, long_line_bytes), "line-chunks"
    )
    suspects = materialize(
        _find_duplicate_candidates(chunks.rows), "suspect-chunks"
    ).rows
    chunks.release()
    repeats = _verify_duplicates(
        _with_spans(rows, version, suspects), suspects, keep_first
    )

    spans = F.coalesce("spans", F.array())
    each_line = F.transform(
        spans, lambda span: F.sequence(span.first_line, span.last_line)
    )
    removed = F.array_distinct(F.flatten(each_line))

    def remaining(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    shortened = evaluate_once(F.split("text", "\n"), remaining)
    results = {
        text_column.lower(): F.when(F.isnull("spans"), F.col("text")).otherwise(
            shortened
        ),
        "removed_lines": F.size(removed),
        "removed_spans": spans,
    }
    return restore_columns(_with_spans(rows, version, repeats), docs, **results)
