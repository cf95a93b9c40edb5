"""Helpers for reading a feed as a stream and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.functions.literals import timestamp_ntz_literal
from icelane.sources.filesystem import Location, join_path
from icelane.sources.spec import TableSpec
from icelane.sources.store import Store
from icelane.sources.tables import MissingTableError, has_table, table_path


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Without an `interval` such as "1 minute", the query processes all available data and stops, and
    can be restarted later. `files_per_batch` splits a backlog into several micro-batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_feed_stream(
    spark: SparkSession, folder: Location, spec: TableSpec, trigger: Pace
) -> DataFrame:
    """Read `<folder>/<feed>.parquet` as a stream with the feed's declared schema."""
    if not has_table(spark, folder, spec):
        raise MissingTableError(f"there is no feed at {table_path(folder, spec)}")
    reader = spark.readStream.schema(spec.schema)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(join_path(folder, f"{{{spec.name}.parquet}}"))


def run_stream(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch, resuming from the job's checkpoint in the store."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", store.path("checkpoints", job_name))
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_time_range_filter(
    batch_df: DataFrame, time_column: str, margin: timedelta = timedelta()
) -> Column:
    """Return a predicate for rows whose `time_column` is within `margin` of the batch's time range.

    Logs are written roughly in time order, so Parquet statistics let this predicate skip most
    files instead of scanning the full history for every batch.
    """
    min_time, max_time = batch_df.agg(F.min(time_column), F.max(time_column)).first()
    if min_time is None:
        return F.lit(False)
    return F.col(time_column).between(
        timestamp_ntz_literal(min_time) - margin,
        timestamp_ntz_literal(max_time) + margin,
    )
