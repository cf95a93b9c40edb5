from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from icelane.llm import line_dedup
from icelane.llm.line_dedup import remove_duplicate_chunks
from icelane.llm.queries import read_corpus_table, deduplicated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_NODE_PATTERN,
    TEXT_SCHEMA,
    make_df,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_final_plan, rows_by_key


def make_short_lines(rng, count):
    return [random_text(rng, 8) for _ in range(count)]


def spark_xxhash64(*values):
    """Reproduce Spark's xxhash64 for strings and longs, using its initial seed of 42."""
    seed = 42
    for value in values:
        data = (
            value.encode()
            if isinstance(value, str)
            else (value % 2**64).to_bytes(8, "little")
        )
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (seed >> 63 << 64)


def chunk_spans(lines):
    line_nos = [line_no for line_no, line in enumerate(lines) if split_words(line)]
    sizes = [len(lines[line_no].encode()) for line_no in line_nos]
    hashes = [
        spark_xxhash64(*pair)
        for pair in pairwise(spark_xxhash64(lines[n]) for n in line_nos)
    ]
    local_minima = (
        n for n in range(2, len(hashes)) if hashes[n - 2] > hashes[n - 1] <= hashes[n]
    )
    for start, end in pairwise([0, *local_minima, len(line_nos)]):
        if end - start > 1 and sum(sizes[start:end]) >= 64:
            yield line_nos[start], line_nos[end - 1]
    yield from (
        (line_no, line_no) for line_no, size in zip(line_nos, sizes) if size >= 200
    )


def expected_deduplicated_rows(rows, keep_first=True, other_values=()):
    """Yield the expected rows, finding duplicates with a dictionary keyed by full chunk text."""
    occurrences_by_chunk = defaultdict(list)
    removed_by_doc = defaultdict(set)
    for doc_id, text in {row for row in rows if None not in row}:
        lines = text.split("\n")
        version = spark_xxhash64(text, str(doc_id), *other_values)
        for start, end in chunk_spans(lines):
            occurrences_by_chunk[tuple(lines[start : end + 1])].append(
                (doc_id, version, start, end, text)
            )
    for occurrences in occurrences_by_chunk.values():
        for doc_id, _, start, end, text in sorted(occurrences)[
            keep_first or len(occurrences) == 1 :
        ]:
            removed_by_doc[doc_id, text].update(range(start, end + 1))
    for doc_id, text in rows:
        removed_line_nos = removed_by_doc[doc_id, text]
        kept_lines = (
            line
            for line_no, line in enumerate((text or "").split("\n"))
            if line_no not in removed_line_nos
        )
        yield doc_id, text and "\n".join(kept_lines), len(removed_line_nos)


def test_removes_duplicate_passage_at_any_offset_and_keeps_other_text(spark, all_plans):
    rng = Random(1)
    passage = make_short_lines(rng, 40)
    paragraph = random_text(rng, 60)
    unique_lines = {
        n: (make_short_lines(rng, n), make_short_lines(rng, 3)) for n in range(12)
    }
    texts = {
        n: "\n".join([*head, *passage, *tail, paragraph])
        for n, (head, tail) in unique_lines.items()
    }
    texts[50] = "\n".join(make_short_lines(rng, 30))
    texts[51] = texts[52] = "Yes.\nNo."

    result = remove_duplicate_chunks(make_df(spark, TEXT_SCHEMA, texts.items()))
    rows_by_id = rows_by_key(result, "doc_id")
    for n in (0, 50, 51, 52):
        assert rows_by_id[n][1:] == (texts[n], 0, [])
    for n in range(1, 12):
        lines = rows_by_id[n].text.split("\n")
        assert [line for line in lines if line not in passage] == [
            *unique_lines[n][0],
            *unique_lines[n][1],
        ]
        assert not set(lines) & set(passage[7:-7])
        removed_line_nos = {
            i
            for start, end in rows_by_id[n].removed_spans
            for i in range(start, end + 1)
        }
        assert lines == [
            line
            for i, line in enumerate(texts[n].split("\n"))
            if i not in removed_line_nos
        ]
    assert not PYTHON_NODE_PATTERN.search(all_plans(result))


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_case_and_heavily_duplicated_texts_match_reference(
    spark, as_if_large, keep_first
):
    rng = Random(2)
    line_pool = [
        *make_short_lines(rng, 4),
        random_text(rng, 40),
        "",
        " \r",
        "é" * 32,
        "x",
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))))
        for n in range(10, 210)
    ]
    rows += [(n, "\n".join(line_pool)) for n in range(300, 400)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "\n".join(line_pool)),
        *rows[:20],
        (10, rows[30][1]),
    ]
    rows += [(500, "\n".join(make_short_lines(rng, 5000) * 2))]
    docs_df = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows), "spans", "version", "removed_lines", "a.`b"
    )

    result = remove_duplicate_chunks(docs_df, keep_first=keep_first)
    assert result.columns == [*docs_df.columns, "removed_spans"]
    actual = result.collect()
    expected = expected_deduplicated_rows(rows, keep_first, ["mine"] * 4)
    assert_same_rows(
        ((row.doc_id, row.text, row.removed_lines) for row in actual), expected
    )
    assert {(row.spans, row.version, row["a.`b"]) for row in actual} == {("mine",) * 3}


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_line_hash", lambda line: F.lit(0))
    rng = Random(3)
    texts = ["\n".join(make_short_lines(rng, 4)) for _ in range(5)]
    result = remove_duplicate_chunks(
        make_df(spark, TEXT_SCHEMA, enumerate([*texts, texts[2]]))
    )
    assert [row.text for row in result.orderBy("doc_id").collect()] == [*texts, ""]


def test_chunk_comparison_and_removal_reuse_one_text_shuffle(
    spark, small_sample, as_if_large
):
    plan = get_final_plan(
        remove_duplicate_chunks(read_corpus_table(spark, small_sample, "documents"))
    )
    assert "ReusedExchange" in plan
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_chunks(make_df(spark, TEXT_SCHEMA)).count() == 0


def test_sample_data_matches_reference(spark, sample):
    expected = list(
        expected_deduplicated_rows(
            read_stored_rows(sample, "documents", "doc_id", "text")
        )
    )
    assert_same_rows(
        (row[:3] for row in deduplicated_lines(spark, sample).collect()), expected
    )
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected) / 3
