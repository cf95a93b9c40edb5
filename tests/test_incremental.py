"""Check that jobs sharing a store are consistent and that their work scales with batch size."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from icelane.plans.load.cargo import cargo_load
from icelane.sources.catalog import CARGO_REPORTS, ROUTE_QUOTES, SHIPPING_STATS
from icelane.sources.store import Store, StoredTable
from icelane.sources.tables import read_table
from icelane.streaming import routes as route_streams
from icelane.streaming.cargo import stream_cargo_load, stream_trade_index
from icelane.streaming.runner import Pace
from tests.support import make_arrow_table, column


def make_report(report_id, month, volume, corridor_id=1, year=2020):
    return {
        "report_id": report_id,
        "corridor_id": corridor_id,
        "year": year,
        "volume_mt": volume,
        "reported_at": datetime(2025, month, 1),
    }


def write_feed_file(folder, spec, file_index, rows):
    feed_dir = folder / f"{spec.name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), feed_dir / f"{file_index}.parquet")


def read_latest_version(store, spec):
    return pq.read_table(max(Path(store.path(spec.name)).iterdir())).to_pylist()


def test_older_report_never_overwrites_newer_in_batch_or_streaming(
    spark, tables, tmp_path
):
    newer_source, older_source = (
        tables(cargo_reports=[row])
        for row in (make_report(1, 3, 9.0), make_report(2, 1, 1.0))
    )
    for first_job, second_job in (
        (cargo_load, stream_cargo_load),
        (stream_cargo_load, cargo_load),
    ):
        stats_table = Store(spark, tmp_path / first_job.__name__).table(SHIPPING_STATS)
        first_job(spark, newer_source, tmp_path / first_job.__name__)
        assert column(stats_table.read(), "volume_mt") == [9]
        assert column(
            second_job(spark, older_source, tmp_path / first_job.__name__), "volume_mt"
        ) == [9]


def test_large_cargo_batches_do_not_read_stored_rows(spark, tmp_path, monkeypatch):
    original_add, input_files = StoredTable.add, []

    def spy_add(table, rows, batch_id):
        input_files.extend(rows.inputFiles())
        original_add(table, rows, batch_id)

    monkeypatch.setattr(StoredTable, "add", spy_add)
    for year in (2020, 2021):
        rows = [
            make_report(year * 1000 + n, 1, float(year), n, year) for n in range(1000)
        ]
        write_feed_file(tmp_path / "feeds", CARGO_REPORTS, year, rows)
    for job in (stream_cargo_load, stream_trade_index):
        result = job(
            spark, tmp_path / "feeds", tmp_path / "store", Pace(files_per_batch=1)
        )
        assert result.count() == 2000
    assert not any(str(tmp_path / "store") in path for path in input_files)


def test_route_pairing_processes_only_port_pairs_in_batch(spark, tmp_path, monkeypatch):
    original_pair_quotes = route_streams._pair_quotes
    row_counts = []

    def spy_pair_quotes(quotes, within):
        row_counts.append(quotes.count())
        return original_pair_quotes(quotes, within)

    monkeypatch.setattr(route_streams, "_pair_quotes", spy_pair_quotes)
    base_quote = {
        "corridor_id": 1,
        "origin_port": "a",
        "quoted_at": datetime(2025, 1, 1),
    }
    history = [
        {**base_quote, "quote_id": n, "dest_port": f"{n}", "route": "cape"}
        for n in range(100)
    ]
    new_quotes = [{**base_quote, "quote_id": 100, "dest_port": "7", "route": "polar"}]
    for file_index, rows in enumerate((history, new_quotes)):
        write_feed_file(tmp_path / "feeds", ROUTE_QUOTES, file_index, rows)
        pairs_df = route_streams.stream_route_pairing(
            spark, tmp_path / "feeds", tmp_path / "store"
        )
    assert row_counts == [100, 2] and [row[:2] for row in pairs_df.collect()] == [
        (100, 7)
    ]
