"""An exact Jaccard self-join on word shingles, reduced to classes of near duplicates.

1. Every shingle's document frequency is counted over the whole corpus. A document with too many
   shingles of its own can link with nothing and is finished. Equal sets are folded into one.
2. The other sets are indexed by the token combinations of their prefixes (see `signatures`).
3. Each signature names its most typical set as pivot. A pivot's neighbourhood is all sets of its
   signatures, so every candidate pair lies within a neighbourhood, and no pairs are ever listed.
4. Neighbourhoods are verified in strips of bounded size, each with the pivot. That joins most of a
   large group of near copies. Members that it leaves out are then verified against all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icelane.llm.shared.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_length_encode,
    to_binary,
)
from icelane.llm.shared.components import (
    connected_components,
    local_connected_components,
    with_component_id,
)
from icelane.llm.shared.corpus_counts import DocumentBlock, BlockedCorpus
from icelane.llm.shared.frames import select_id_and_text, materialize
from icelane.llm.shared.tiles import assign_tiles, map_tiles
from icelane.llm.shared.words import ngram_keys
from icelane.llm.signatures import prefix_signatures
from icelane.operators.skew import skew_aware_lookup_join

# A set weighs at least this many shingles, which bounds the number of sets in a strip.
MIN_WEIGHT = 256

# Overlaps are counted in dense matrices of at most this many cells.
MAX_MATRIX_CELLS = 1 << 22

_SHINGLE_SETS_SCHEMA = """doc_id long, n_shingles long, fingerprint binary, oddness long, shared binary,
    class_sizes array<long>"""
_SIGNATURE_INDEX_SCHEMA = """set_id long, doc_id long, n_shingles long, fingerprint binary, shared binary,
    signatures array<long>"""


def _extract_shingles(
    n: int, block: DocumentBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's distinct shingles, and each document's as pairs of document and place in them."""
    lengths = block.lengths
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    keys = ngram_keys(block.words, lengths, n)[
        concat_ranges(lengths_to_offsets(lengths)[1:] - counts, counts)
    ]
    distinct, places = np.unique(keys, return_inverse=True)
    pairs, _ = run_length_encode(np.sort(lengths_to_row_indices(counts) << 32 | places))
    return distinct, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(n: int, block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
    distinct, _, places = _extract_shingles(n, block)
    return distinct, np.bincount(places, minlength=len(distinct))


def _meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Whether two sets with this overlap, whose sizes add up to `total_size`, are linked."""
    return overlap * threshold.denominator >= threshold.numerator * (
        total_size - overlap
    )


def _build_shingle_sets(
    n: int,
    threshold: Fraction,
    class_limits: Sequence[int],
    block: DocumentBlock,
    totals: list[np.ndarray],
) -> pa.Table:
    """Each document's size and, if it may have a partner, its shared shingles, rarest first.

    Documents get one `fingerprint` if they link with each other and look alike to all others.
    `oddness`, from 0 to 127, is the share of shingles far rarer than the document's usual ones.
    """
    distinct, owners, places = _extract_shingles(n, block)
    docs = len(block.lengths)
    frequencies = totals[0][places]
    sizes = np.bincount(owners, minlength=docs)
    counts = np.bincount(owners[frequencies > 1], minlength=docs)
    counts[~_meets_jaccard_threshold(counts, sizes + counts, threshold)] = 0

    kept = np.flatnonzero((frequencies > 1) & (counts[owners] > 0))
    kept = kept[np.lexsort((frequencies[kept], owners[kept]))]
    tokens = distinct[places[kept]]
    owners = owners[kept]
    frequencies = frequencies[kept]
    classes = len(class_limits) + 1
    in_class = owners * classes + np.searchsorted(class_limits, frequencies)
    class_sizes = np.bincount(in_class, minlength=docs * classes)

    offsets = lengths_to_offsets(counts)
    doc_ids = block.doc_ids.to_pylist()
    fingerprints = [None] * docs
    oddness = np.zeros(docs, np.int64)
    for doc in np.flatnonzero(counts):
        own = slice(offsets[doc], offsets[doc + 1])
        size = sizes[doc]
        kind = (
            f"{size}"
            if _meets_jaccard_threshold(counts[doc], 2 * size, threshold)
            else f"{size} {doc_ids[doc]}"
        )
        fingerprints[doc] = xxhash.xxh3_128_digest(
            f"{kind};".encode() + tokens[own].tobytes()
        )
        usual = np.count_nonzero(
            2 * frequencies[own] > frequencies[own][counts[doc] // 2]
        )
        oddness[doc] = -(-127 * (size - usual) // size)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "oddness": oddness,
            "shared": to_binary(tokens, offsets),
            "class_sizes": pa.ListArray.from_arrays(
                np.arange(docs + 1) * classes, class_sizes
            ),
        }
    )


def _build_signature_index(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """One row per fingerprint, with its signatures. Typical sets get the smallest `set_id`."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = from_binary(batch["shared"], np.uint64)
            class_sizes = (
                batch["class_sizes"].flatten().to_numpy().reshape(batch.num_rows, -1)
            )
            found = [
                prefix_signatures(
                    tokens[offsets[i] : offsets[i + 1]], class_sizes[i], n, threshold
                )
                for i, n in enumerate(batch["n_shingles"].to_pylist())
            ]
            ends = lengths_to_offsets(np.array([len(keys) for keys in found]))
            signatures = pa.ListArray.from_arrays(
                ends, np.concatenate(found).view(np.int64)
            )
            yield batch.drop_columns("class_sizes").append_column(
                "signatures", signatures
            )

    alike = (
        F.first(x).alias(x) for x in ("n_shingles", "oddness", "shared", "class_sizes")
    )
    distinct = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), *alike
    )
    set_id = F.shiftleft("oddness", 56) + F.monotonically_increasing_id()
    return distinct.select(
        set_id.alias("set_id"),
        "doc_id",
        "n_shingles",
        "fingerprint",
        "shared",
        "class_sizes",
    ).mapInArrow(sign, _SIGNATURE_INDEX_SCHEMA)


def _build_neighbourhoods(indexed: DataFrame) -> DataFrame:
    """(pivot, set_id, doc_id, weight) for each set in each neighbourhood, the pivot included."""
    weight = F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
    signature = F.explode("signatures").alias("signature")
    postings = indexed.select("set_id", "doc_id", weight, signature)
    pivots = (
        postings.groupBy("signature")
        .agg(F.min("set_id").alias("pivot"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    members = skew_aware_lookup_join(postings, pivots, "signature", ["set_id"], "inner")
    return members.select("pivot", "set_id", "doc_id", "weight").distinct()


def _intersection_sizes(
    tokens: np.ndarray, offsets: np.ndarray, split: int
) -> np.ndarray:
    """How many tokens each set before `split`, or each of all, shares with each from it on."""
    sets = len(offsets) - 1
    _, places, holders = np.unique(tokens, return_inverse=True, return_counts=True)
    is_common = holders > 1
    kept = is_common[places]
    rows = lengths_to_row_indices(np.diff(offsets))[kept]
    columns = lengths_to_offsets(is_common)[places[kept]]
    overlaps = np.zeros((split or sets, sets - split), np.int64)
    total = np.count_nonzero(is_common)
    width = max(1, MAX_MATRIX_CELLS // sets)
    for start in range(0, total, width):
        inside = (columns >= start) & (columns < start + width)
        holds = np.zeros((sets, min(width, total - start)), np.float32)
        holds[rows[inside], columns[inside] - start] = 1
        overlaps += (holds[: split or sets] @ holds[split:].T).astype(np.int64)
    return overlaps


def _verify_tile_pairs(threshold: Fraction, tile: pa.Table, split: int) -> pa.Table:
    """Edges that connect the same sets of a tile as all its links do."""
    sizes = tile["n_shingles"].to_numpy()
    doc_ids = tile["doc_id"].to_numpy()
    overlaps = _intersection_sizes(*from_binary(tile["shared"], np.uint64), split)
    total_sizes = sizes[: len(overlaps), None] + sizes[split:]
    left, right = np.nonzero(_meets_jaccard_threshold(overlaps, total_sizes, threshold))
    ordered, ranks = np.unique(doc_ids, return_inverse=True)
    roots = ordered[
        local_connected_components(len(ordered), ranks[left], ranks[right + split])
    ]
    return pa.table({"node": ordered, "component": roots}).filter(ordered != roots)


def _find_tile_edges(
    tiles: DataFrame, indexed: DataFrame, threshold: Fraction
) -> DataFrame:
    sets = indexed.select("set_id", "doc_id", "n_shingles", "shared")
    filled = tiles.select("pivot", "set_id", "strip", "low", "high").join(
        sets, "set_id"
    )
    return map_tiles(
        filled,
        "pivot",
        partial(_verify_tile_pairs, threshold),
        "node long, component long",
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Tiles of one strip each, with the pivot in all of them."""
    every = F.sequence(F.lit(0), F.col("strips") - 1)
    one = F.array(F.pmod(F.xxhash64("set_id"), "strips"))
    strip = F.explode(F.when(F.col("set_id") == F.col("pivot"), every).otherwise(one))
    return members.withColumn("strip", strip).selectExpr(
        "*", "strip AS low", "strip AS high"
    )


def _find_unresolved_neighbourhoods(
    labelled: DataFrame, strip_shingles: int
) -> DataFrame:
    """The neighbourhoods that span several components, with the `main` one and their strips."""
    weights = labelled.groupBy("pivot", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    return (
        weights.groupBy("pivot")
        .agg(
            F.max(F.struct("weight", "component_id")).component_id.alias("main"),
            F.ceil(F.max("weight") / strip_shingles).alias("main_strips"),
            F.ceil((F.sum("weight") - F.max("weight")) / strip_shingles).alias(
                "open_strips"
            ),
        )
        .filter("open_strips > 0")
    )


def _find_components(
    candidates: DataFrame, count: int, threshold: Fraction, strip_shingles: int
) -> DataFrame:
    """The connected components of the `count` documents that may have a partner."""
    indexed = materialize(_build_signature_index(candidates, threshold), "indexed-sets")
    members = materialize(_build_neighbourhoods(indexed.rows), "neighbourhoods")
    strips = F.ceil(F.sum("weight") / strip_shingles).alias("strips")

    def by_pivot(rows: DataFrame, details: DataFrame) -> DataFrame:
        return skew_aware_lookup_join(
            rows, details, "pivot", ["set_id"], "inner", at_most=count
        )

    sized = by_pivot(members.rows, members.rows.groupBy("pivot").agg(strips))

    firsts = indexed.rows.select("fingerprint", F.col("doc_id").alias("first"))
    holders = candidates.select("fingerprint", "doc_id")
    copies = skew_aware_lookup_join(
        holders, firsts, "fingerprint", ["doc_id"], "inner", at_most=count
    )
    links = _find_tile_edges(_build_pivot_tiles(sized), indexed.rows, threshold)
    components = connected_components(links.union(copies.select("doc_id", "first")))

    labelled = with_component_id(sized.filter("strips > 1"), "doc_id", components)
    unfinished = materialize(
        _find_unresolved_neighbourhoods(labelled, strip_shingles), "unfinished"
    )
    if not unfinished.rows.isEmpty():
        tiles = assign_tiles(
            by_pivot(labelled, unfinished.rows),
            "set_id",
            settled=F.col("component_id") == F.col("main"),
            open_strips=F.col("open_strips"),
            settled_strips=F.col("main_strips"),
        )
        more = _find_tile_edges(tiles, indexed.rows, threshold)
        components = connected_components(components.union(more))
    for table in (indexed, members, unfinished):
        table.release()
    return components


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float | Fraction = 0.8,
    class_limits: Sequence[int] = (16, 512),
    strip_shingles: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row; the last is the smallest id reachable by links.

    Words lie between ASCII white space, with A-Z in lower case. A document's set is its distinct
    runs of `shingle_words` words, or the whole sequence if it is shorter. Two documents link if
    their Jaccard similarity reaches `threshold`, compared in whole numbers. No link is missed.

    Shingles in at most `class_limits[0]` documents are indexed singly, those up to the next limit
    in pairs, and so on. Like `strip_shingles`, this changes only the work and not the result.

    A null text, or one without words, has an empty set and links with nothing. Nor does a row with
    a null id, whose component is null. Rows with one id are one node of the graph, and each is
    returned. Other columns are ignored, and an empty table gives an empty result.
    """
    exact = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < exact <= 1 or shingle_words < 1:
        raise ValueError("the threshold must be in (0, 1], and a shingle needs a word")
    texts = select_id_and_text(docs, id_column, text_column)
    corpus = BlockedCorpus(texts.withColumn("counted", F.lit(True)))
    frequencies = corpus.totals(partial(_count_shingles, shingle_words))
    describe = partial(_build_shingle_sets, shingle_words, exact, sorted(class_limits))
    sets = materialize(
        corpus.map([frequencies], describe, _SHINGLE_SETS_SCHEMA), "shingle-sets"
    )
    corpus.release()

    candidates = sets.rows.filter("fingerprint IS NOT NULL AND doc_id IS NOT NULL")
    components = _find_components(candidates, candidates.count(), exact, strip_shingles)
    sizes = sets.rows.select("doc_id", "n_shingles")
    classes = materialize(
        with_component_id(sizes, "doc_id", components), "near-duplicates"
    )
    sets.release()
    return classes.rows


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """The rows with the smallest id of their class; see `near_duplicate_classes` for the options.

    Classes are made of ids: rows with a null id stay, and so do repeated rows of an id that stays.
    """
    classes = cluster_near_duplicates(docs, id_column=id_column, **options)
    # Written out, the list has a known size, and a short one spares the texts their shuffle.
    later = materialize(
        classes.filter("doc_id != component_id").select("doc_id"), "later-copies"
    ).rows
    return docs.join(later, docs[id_column] == later["doc_id"], "left_anti")
