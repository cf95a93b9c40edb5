"""End-to-end refresh pipeline: load, score and publish."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from icelane.method import EDITION_TIMESTAMP, DEFAULT_METHOD, Method
from icelane.plans.dashboard.views import DASHBOARD_VIEW, VIEW_INPUTS, publish_views
from icelane.plans.load.feeds import load_feeds
from icelane.plans.load.schema import prepare_tables
from icelane.plans.scoring.score_table import store_scores
from icelane.sources.filesystem import Location
from icelane.sources.store import Store
from icelane.sources.tables import Source


def raw_to_dashboard(
    spark: SparkSession,
    source: Source,
    store_root: Location | None = None,
    run_time: datetime = EDITION_TIMESTAMP,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Load the raw feeds into the store, recompute the scores and publish the dashboard.

    Each stage is idempotent and reads only data committed by the previous stage, so an
    interrupted refresh can safely be rerun.
    """
    store = Store(spark, store_root, source)
    prepare_tables(store, run_time)
    load_feeds(store, source, run_time)
    store_scores(store, run_time, method)
    return publish_views(spark, store.snapshot(VIEW_INPUTS))[DASHBOARD_VIEW].drop(
        "metric_id"
    )
