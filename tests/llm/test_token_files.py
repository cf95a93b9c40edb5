import hashlib
import shutil
from random import Random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from icelane.llm.queries import token_file_digests
from icelane.llm.shared.tokenizer import resolve_tokenizer_path
from icelane.llm.token_files import (
    CorruptTokenFileError,
    TokenReader,
    read_index,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    as_bytes,
    checksum,
    make_df,
    random_text,
    read_stored_rows,
    encode_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TOKENIZER_FILE = "word_bpe_49k.json"
SHORT_DOC_IDS = range(100, 700)


def corpus():
    rng = Random(1)
    phrases = [random_text(rng, 5) for _ in range(40)]
    rows = [(doc_id, " ".join(rng.choices(phrases, k=6))) for doc_id in SHORT_DOC_IDS]
    rows += [*enumerate(EDGE_CASE_TEXTS, -2), (2**62, random_text(rng, 30_000))]
    rows += [(None, "no id"), (50, "twice"), (50, "twice"), (50, "another")]
    rng.shuffle(rows)
    return rows


def expected_file_layout(rows):
    """Yield (doc_id, start, ids) for each row, ordered by doc_id (nulls first) and then text."""
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        ids = encode_text(TOKENIZER_FILE, text, 1)
        yield doc_id, start, ids
        start += len(ids)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    docs = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, corpus()), "start", "offset", "file", "shard"
    )
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        1,
        sample_docs=300,
        shards=3,
    )
    return output_dir


def test_round_trips_all_rows_in_doc_id_order(spark, written):
    expected = [
        (doc_id, start, as_bytes(ids))
        for doc_id, start, ids in expected_file_layout(corpus())
    ]
    assert read_token_files(spark, written).orderBy("start").collect() == expected
    index_rows = read_index(spark, written).orderBy("file", "offset").collect()
    assert [row.start for row in index_rows] == [row[1] for row in expected]
    assert len({row.file for row in index_rows}) == 3


def test_reads_single_document_from_its_index_entry(spark, written):
    entry = read_index(spark, written).filter("doc_id = 333").first()
    ids = encode_text(TOKENIZER_FILE, dict(corpus())[333], 1)
    assert TokenReader(written.as_uri()).document(entry).tolist() == ids
    assert read_token_files(
        spark, written, F.col("doc_id") == 333
    ).first().ids == as_bytes(ids)
    dictionary = (written / "dictionary.zstd").read_bytes()
    assert entry.dictionary_hash == hashlib.sha256(dictionary).hexdigest()


def test_dictionary_halves_compressed_size_of_short_documents(spark, written):
    texts = dict(corpus())
    payloads = (
        np.array(encode_text(TOKENIZER_FILE, texts[n], 1), "<u2").tobytes()
        for n in SHORT_DOC_IDS
    )
    size_without_dictionary = sum(
        len(zstandard.compress(payload)) for payload in payloads
    )
    index_rows = read_index(spark, written).collect()
    assert (
        sum(row.n_bytes for row in index_rows if row.doc_id in SHORT_DOC_IDS)
        < size_without_dictionary / 2
    )


@pytest.mark.parametrize("damaged", ["dictionary", "frame"])
def test_corruption_raises_instead_of_returning_wrong_ids(
    spark, written, tmp_path, damaged
):
    copy_dir = shutil.copytree(written, tmp_path / "copy")
    entry = read_index(spark, written).filter("doc_id = 333").first()
    file_name, byte_offset = {
        "dictionary": ("dictionary.zstd", 200),
        "frame": (entry.file, entry.offset + entry.n_bytes - 6),
    }[damaged]
    data = bytearray((copy_dir / file_name).read_bytes())
    data[byte_offset] ^= 0x55
    (copy_dir / file_name).write_bytes(data)
    with pytest.raises(CorruptTokenFileError):
        TokenReader(copy_dir.as_uri()).document(entry)


def test_ignores_orphan_file_from_failed_task(spark, written, tmp_path):
    copy_dir = shutil.copytree(written, tmp_path / "copy")
    (copy_dir / "shards" / "000001-unfinished.bin").write_bytes(b"TOK")
    assert read_token_files(spark, copy_dir).count() == len(corpus())


def test_round_trips_single_document_with_token_id_over_16_bits(spark, tmp_path):
    docs = make_df(spark, TEXT_SCHEMA, [(1, "ice")])
    write_token_files(docs, tmp_path, resolve_tokenizer_path(TOKENIZER_FILE), 2**20)
    (row,) = read_token_files(spark, tmp_path).collect()
    assert row.ids == as_bytes(encode_text(TOKENIZER_FILE, "ice", 2**20))


def test_empty_input_writes_empty_index_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        make_df(spark, TEXT_SCHEMA),
        tmp_path,
        resolve_tokenizer_path(TOKENIZER_FILE),
        1,
    )
    assert (
        write_token_files(*args).count()
        == read_token_files(spark, tmp_path).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_sample_digests_match_full_text_encoding(spark, small_sample):
    rows = expected_file_layout(
        read_stored_rows(small_sample, "documents", "doc_id", "text")
    )
    expected = [(doc_id, start, len(ids), checksum(ids)) for doc_id, start, ids in rows]
    assert_same_rows(token_file_digests(spark, small_sample).collect(), expected)
