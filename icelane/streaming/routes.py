"""Structured Streaming jobs for the route quotes feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from icelane.functions.savings import saving_pct
from icelane.operators.skew import count_join_sides, tiled_join
from icelane.plans.dashboard.views import max_by_route_type, with_comparison_saving_pct
from icelane.plans.routes.pairings import HAS_PORTS, IS_POLAR, PORT_PAIR_KEY
from icelane.sources.catalog import BIGINT, DOUBLE, INT, ROUTE_QUOTES, TIMESTAMP_NTZ
from icelane.sources.filesystem import Location
from icelane.sources.spec import Field, TableSpec
from icelane.sources.store import Store
from icelane.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    batch_time_range_filter,
    read_feed_stream,
    run_stream,
)

_IS_VALID_QUOTE = "corridor_id IS NOT NULL AND route IS NOT NULL"
_MAX_AGG_COLUMNS = ("dist_current_nm", "dist_polar_nm", "last_quoted_at")


def _merge_comparisons(rows: DataFrame) -> DataFrame:
    max_df = rows.groupBy(*PORT_PAIR_KEY).agg(
        *(F.max(name).alias(name) for name in _MAX_AGG_COLUMNS)
    )
    return with_comparison_saving_pct(max_df).select(*rows.columns)


LIVE_ROUTE_COMPARISON = TableSpec(
    "live_route_comparison",
    (
        *ROUTE_QUOTES.pick(*PORT_PAIR_KEY),
        Field("dist_current_nm", INT),
        Field("dist_polar_nm", INT),
        Field("saving_pct", DecimalType(14, 1)),
        Field("last_quoted_at", TIMESTAMP_NTZ),
    ),
    key=PORT_PAIR_KEY,
    merge=_merge_comparisons,
)

_QUOTE_COLUMNS = ("quote_id", *PORT_PAIR_KEY, "route", "distance_nm", "quoted_at")

# Deduplicated quotes, each with the ID of the micro-batch in which it first arrived.
SEEN_QUOTES = TableSpec(
    "seen_quotes",
    (*ROUTE_QUOTES.pick(*_QUOTE_COLUMNS), Field("batch_id", BIGINT)),
    cluster_by=("quoted_at", "quote_id"),
)

QUOTE_PAIRS = TableSpec(
    "quote_pairs",
    (
        Field("polar_quote_id", BIGINT),
        Field("other_quote_id", BIGINT),
        Field("corridor_id", BIGINT),
        Field("saving_pct", DOUBLE),
        Field("paired_at", TIMESTAMP_NTZ),
    ),
)


def stream_route_comparison(
    spark: SparkSession,
    folder: Location,
    store_root: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the comparison of polar and current route distances for each port pair."""
    store = Store(spark, store_root)
    table = store.table(LIVE_ROUTE_COMPARISON)

    def upsert_batch(quotes: DataFrame, batch_id: int) -> None:
        max_df = quotes.groupBy(*PORT_PAIR_KEY).agg(
            *max_by_route_type("distance_nm", "dist_current_nm", "dist_polar_nm"),
            F.expr("max(quoted_at) AS last_quoted_at"),
        )
        table.add(with_comparison_saving_pct(max_df), batch_id)

    valid_df = read_feed_stream(spark, folder, ROUTE_QUOTES, pace).filter(
        _IS_VALID_QUOTE
    )
    run_stream(
        valid_df.select(*_QUOTE_COLUMNS),
        store,
        LIVE_ROUTE_COMPARISON.name,
        upsert_batch,
        pace,
    )
    return table.read_or_empty()


def _pair_quotes(quotes: DataFrame, within: timedelta) -> DataFrame:
    """Join polar and non-polar quotes at most `within` apart, where at least one has `is_new` set.

    Timestamps are bucketed by that interval and the bucket is part of the join key, so a quote is
    only compared with its own and the two adjacent buckets, however long its port pair's history is.
    """
    seconds_expr = "timestampdiff(SECOND, TIMESTAMP_NTZ '0001-01-01', quoted_at)"
    bucket = f"floor({seconds_expr} / {within.total_seconds() + 1}D)"
    radius = f"int({IS_POLAR})"
    bucketed_df = quotes.selectExpr(
        "*", f"explode(sequence({bucket} - {radius}, {bucket} + {radius})) AS slot"
    )
    join_keys = [*PORT_PAIR_KEY, "slot", "rival_is_new"]
    # New polar quotes match all non-polar quotes; previously seen polar quotes match only new ones.
    match_flags = (
        f"IF({IS_POLAR}, IF(is_new, array(true, false), array(true)), array(is_new))"
    )
    keyed_df = bucketed_df.selectExpr("*", f"explode({match_flags}) AS rival_is_new")
    value_columns = ("quote_id", "distance_nm", "quoted_at")
    polar_df, other_df = (
        keyed_df.filter(condition).selectExpr(
            *join_keys, *(f"{name} AS {side}_{name}" for name in value_columns)
        )
        for side, condition in (("polar", IS_POLAR), ("other", f"NOT {IS_POLAR}"))
    )
    saving_col = saving_pct(F.col("other_distance_nm"), F.col("polar_distance_nm"))
    return (
        tiled_join(
            polar_df,
            other_df,
            join_keys,
            count_join_sides(keyed_df, join_keys, IS_POLAR),
        )
        .filter(F.expr("abs(polar_quoted_at - other_quoted_at)") <= within)
        .withColumn("saving_pct", saving_col)
        .withColumn("paired_at", F.greatest("polar_quoted_at", "other_quoted_at"))
    )


def stream_route_pairing(
    spark: SparkSession,
    folder: Location,
    store_root: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Pair polar and non-polar quotes at most `within` apart, emitting the saving once both arrive."""
    store = Store(spark, store_root)
    pairs_table = store.table(QUOTE_PAIRS)
    seen_table = store.table(SEEN_QUOTES)

    def write_pairs(quotes: DataFrame, batch_id: int) -> None:
        time_filter = (
            batch_time_range_filter(quotes, "quoted_at", within)
            if seen_table.exists()
            else F.lit(True)
        )
        batch_keys_df = quotes.select(*PORT_PAIR_KEY).distinct()
        existing_df = seen_table.read_or_empty(batch_keys_df).filter(time_filter)
        new_df = quotes.distinct().join(existing_df, "quote_id", "left_anti")
        seen_table.add(
            new_df.withColumn("batch_id", F.lit(batch_id).cast(BIGINT)), batch_id
        )
        seen_df = (
            seen_table.read(batch_keys_df)
            .filter(time_filter)
            .withColumn("is_new", F.col("batch_id") == batch_id)
        )
        pairs_table.add(_pair_quotes(seen_df, within), batch_id)

    valid_df = read_feed_stream(spark, folder, ROUTE_QUOTES, pace).filter(
        f"{_IS_VALID_QUOTE} AND {HAS_PORTS}"
    )
    run_stream(
        valid_df.select(*_QUOTE_COLUMNS), store, QUOTE_PAIRS.name, write_pairs, pace
    )
    return pairs_table.read_or_empty()
