from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from icelane.method import EDITION_TIMESTAMP
from icelane.plans.load.feeds import load_all
from icelane.plans.load.ice import (
    EXPORT_FOLDER,
    ICE_REJECTS,
    ice_line_rejects,
    ice_load,
)
from icelane.plans.load.schema import schema_setup
from icelane.sources.catalog import (
    CARGO_REPORTS,
    ICE_EXTENT,
    ROUTE_QUOTES,
    STORED_TABLES,
)
from icelane.sources.landing import read_landed_files, scan_landing_folder
from icelane.sources.store import Store
from icelane.sources.tables import read_table
from tests.support import assert_same_rows, rows_by_key

EARLIER_TIME = datetime(2025, 1, 1)

# Synthetic test data with deliberately malformed records.
DIRTY_FILE_BODY = """# comment

 Year, mo, source-dataset, region, Extent, area
1981, 9, X, N, 7.0, 4.4
2010.0, 9, X, N, 5.0, 3.3
2011, 9, X, N, 4.5
2012, 9, X, N, 3.5, 2.4,
2013, 9, X, N, -9999, -9999
2014, 9, X, N, 25, 1.0
2015, 9, X, N, NaN, 1.0
oops, 9, X, N, 4.0, 1.0
2016, 3, "X, merged", N, "4.0", 1.0
"""


def make_ice_file(file_id, body, name="N_09_extent_v4.0.csv", region="basin"):
    return {
        "file_id": file_id,
        "region": region,
        "file_name": name,
        "fetched_at": EARLIER_TIME,
        "body": body,
    }


def list_files_recursively(folder):
    return sorted(Path(folder).rglob("*"))


def test_ice_load_cleans_upserts_exports_and_records_rejects(spark, tables, tmp_path):
    existing_row = {
        "region": "basin",
        "month": 9,
        "extent_mkm2": 9,
        "source": "chart",
        "loaded_at": EARLIER_TIME,
    }
    source = tables(
        ice_files=[
            make_ice_file(1, DIRTY_FILE_BODY),
            make_ice_file(2, None),
            make_ice_file(3, DIRTY_FILE_BODY, name="listing.txt"),
            make_ice_file(4, "year,extent\n2000,1", region="x" * 51),
        ],
        ice_extent=[{**existing_row, "year": 1980}, {**existing_row, "year": 1981}],
    )
    loaded_df = (
        ice_load(spark, source, tmp_path).drop("region", "month").orderBy("year")
    )
    assert [tuple(row) for row in loaded_df.collect()] == [
        (1980, 9, None, "chart", EARLIER_TIME),
        (1981, 7, 1, "chart", EDITION_TIMESTAMP),
        (2010, 5, -1, "ice feed v4", EDITION_TIMESTAMP),
        (2011, 4.5, -1.5, "ice feed v4", EDITION_TIMESTAMP),
        (2016, 4, -2, "ice feed v4", EDITION_TIMESTAMP),
    ]
    assert spark.read.csv(str(tmp_path / EXPORT_FOLDER), header=True).count() == 5
    assert_same_rows(
        Store(spark, tmp_path).table(ICE_REJECTS).read().drop("line").collect(),
        [
            (1, 7, "too_many_fields"),
            (1, 8, "out_of_range"),
            (1, 9, "out_of_range"),
            (1, 10, "bad_extent"),
            (1, 11, "bad_year"),
            (2, None, "missing"),
            (3, None, "bad_name"),
            (4, 2, "region_length"),
        ],
    )


def test_ice_load_rounds_from_exact_decimal_values(spark, tables):
    source = tables(
        ice_files=[
            make_ice_file(1, "year,extent\n2000,1.0001\n2001,1.0002\n2020,4.00005")
        ]
    )
    rows = rows_by_key(ice_load(spark, source), "year")
    assert [rows[year].anomaly_mkm2 for year in (2000, 2001)] == [
        Decimal("-0.0001"),
        Decimal("0.0001"),
    ]
    assert rows[2020].extent_mkm2 == Decimal("4.0001")


def test_feed_without_valid_records_writes_only_rejects(
    spark, tables, tmp_path, caplog
):
    ice_load(spark, tables(ice_files=[make_ice_file(1, "<html>Busy</html>")]), tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == [ICE_REJECTS.name]
    assert "no usable record" in caplog.text and "no_columns" in caplog.text


def test_each_landed_file_is_parsed_with_its_own_header(spark, tmp_path):
    landed_files = {
        "sund øst/7__N_09_extent_v4.0.csv": DIRTY_FILE_BODY,
        "basin/8__N_01_extent_v4.0.csv": "extent,year\r13.5,2020\r",
        "basin/N_02_extent_v4.0.csv": "",
        "basin/notes.txt": "year,extent\n2020,1",
    }
    for name, text in landed_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        scan_landing_folder(spark, tmp_path).collect(),
        [
            (7, 1981, 9, 7.0),
            (7, 2010, 9, 5.0),
            (7, 2011, 9, 4.5),
            (7, 2016, 9, 4.0),
            (8, 2020, 1, 13.5),
        ],
    )
    assert (
        rows_by_key(read_landed_files(spark, tmp_path), "file_id")[7].region
        == "sund øst"
    )


def test_every_landed_file_is_loaded_or_rejected_and_rejects_persist(
    spark, empty, tmp_path
):
    body = "year,extent\n2020,4\n"
    landed_files = {
        "_inner/1__N_09_extent_v4.0.csv": body,
        "basin/2__N_09_extent_v4.0.csv": "",
        ".partial/3__N_09_extent_v4.0.csv": body,
    }
    for name, text in landed_files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True)
        (tmp_path / "landing" / name).write_text(text)
    source = {
        "ice_files": read_landed_files(spark, tmp_path / "landing"),
        "ice_extent": read_table(spark, empty, ICE_EXTENT),
    }
    assert list(rows_by_key(ice_load(spark, source, tmp_path / "store"), "region")) == [
        "_inner"
    ]
    ice_line_rejects(spark, source, tmp_path / "store")
    rejects_df = Store(spark, tmp_path / "store").table(ICE_REJECTS).read()
    assert sorted(rejects_df.select("file_id", "reason").collect()) == [
        (2, "empty"),
        (3, "missing"),
    ]


def test_emoji_or_non_utf8_comments_do_not_drop_records(spark, tmp_path):
    # Synthetic comments: one outside the Basic Multilingual Plane, and one that isn't UTF-8.
    comments = {1: ("#" + "\U0001f9ca" * 40).encode(), 2: "# km² ø ÿ".encode("latin-1")}
    for file_id, comment in comments.items():
        body = comment + b"\nyear,extent\n2019,4\n2020,5\n"
        (tmp_path / f"{file_id}__N_09_extent_v4.0.csv").write_bytes(body)
    assert scan_landing_folder(spark, tmp_path).count() == 4


def test_schema_setup_creates_tables_and_is_idempotent(spark, small_sample, tmp_path):
    leg_count = schema_setup(spark, small_sample, tmp_path).count()
    written_files = list_files_recursively(tmp_path)
    assert schema_setup(spark, small_sample, tmp_path).count() == leg_count > 0
    assert list_files_recursively(tmp_path) == written_files
    for spec in STORED_TABLES:
        assert (
            Store(spark, tmp_path).table(spec).read_as_written().schema == spec.schema
        )


def test_other_feeds_load_when_ice_feed_is_missing(spark, small_sample):
    feeds = {
        spec.name: read_table(spark, small_sample, spec)
        for spec in (CARGO_REPORTS, ROUTE_QUOTES)
    }
    load_stats = rows_by_key(load_all(spark, feeds), "table_name")
    assert load_stats["ice_extent"].rows_after == 0
    assert (
        load_stats["shipping_stats"].rows_inserted > 0
        and load_stats["route_economics"].rows_inserted > 0
    )


def test_other_feeds_load_when_ice_feed_is_unreadable(spark, tables, caplog):
    report = {
        "report_id": 1,
        "corridor_id": 1,
        "year": 2020,
        "reported_at": EARLIER_TIME,
    }
    source = tables(cargo_reports=[report])
    # Simulate a Parquet file truncated during transfer.
    Path(source, "ice_files.parquet").write_bytes(b"PAR1 and then nothing more")
    assert (
        rows_by_key(load_all(spark, source), "table_name")["shipping_stats"].rows_after
        == 1
    )
    assert "cannot be read" in caplog.text
