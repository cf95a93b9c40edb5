"""Tests that streaming output is independent of arrival order, batching and restarts."""

import time
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from icelane.sources import store
from icelane.sources.tables import MissingTableError
from icelane.streaming.cargo import (
    stream_cargo_load,
    stream_feed_health,
    stream_trade_index,
)
from icelane.streaming.ice import stream_ice_alerts, stream_ice_load
from icelane.streaming.routes import stream_route_comparison, stream_route_pairing
from icelane.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Each case: (stream, input feed, table after whose write the stream is stopped, reference SQL name).
STREAM_CASES = [
    (stream_ice_load, "ice_files", "live_ice", "ice_winners"),
    (stream_ice_alerts, "ice_files", "ice_alerts", "ice_alerts"),
    (stream_cargo_load, "cargo_reports", "shipping_stats", "cargo_load"),
    (stream_trade_index, "cargo_reports", "live_trade_index", "live_trade_index"),
    (stream_feed_health, "cargo_reports", "cargo_feed_health", "cargo_feed_health"),
    (stream_feed_health, "cargo_reports", "seen_reports", "cargo_feed_health"),
    (
        stream_route_comparison,
        "route_quotes",
        "live_route_comparison",
        "live_route_comparison",
    ),
    (stream_route_pairing, "route_quotes", "quote_pairs", "quote_pairs"),
    (stream_route_pairing, "route_quotes", "seen_quotes", "quote_pairs"),
]


class FeedSimulator:
    """Simulate a source directory that receives one feed's rows in random order across four files."""

    def __init__(self, tables_dir: str, feed_name: str, source_dir: Path):
        self.folder = source_dir
        self._feed = source_dir / f"{feed_name}.parquet"
        self._feed.mkdir(parents=True)
        for table_path in Path(tables_dir).iterdir():
            if table_path.name != self._feed.name:
                (source_dir / table_path.name).symlink_to(table_path)
        self._rows = pq.read_table(Path(tables_dir, self._feed.name))
        self._order = Random(3).sample(range(len(self._rows)), len(self._rows))

    def land(self, *parts: int) -> None:
        """Write each part to a hidden file, then rename it so readers never see a partial file."""
        for part in parts:
            temp_path = self._feed / f".{part}"
            pq.write_table(self._rows.take(self._order[part::4]), temp_path)
            temp_path.rename(self._feed / f"{part}.parquet")


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        stream_feed_health(spark, tmp_path)
