"""Incremental rescoring of the corridors affected by a cargo load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icelane.method import EDITION_TIMESTAMP, DEFAULT_METHOD, Method, YearRange
from icelane.operators.constraints import split_valid
from icelane.operators.skew import salted_lookup_join
from icelane.plans.datasets import read_corridor_regions
from icelane.plans.load.cargo import (
    to_shipping_rows,
    load_cargo_reports,
    get_latest_reports,
    drop_stale_reports,
)
from icelane.plans.scoring import inputs
from icelane.plans.scoring.composite import score_corridors
from icelane.plans.scoring.score_table import SCORE_INPUTS, write_scores
from icelane.sources.catalog import (
    CARGO_REPORTS,
    ICE_EXTENT,
    ROUTE_ECONOMICS,
    SANCTION_COUNTS,
    SHIPPING_STATS,
)
from icelane.sources.filesystem import materialize
from icelane.sources.store import Store
from icelane.sources.tables import Source, read_table


def find_affected_corridors(
    spark: SparkSession, source: Source, years: YearRange
) -> DataFrame:
    """Return corridors whose `cargo` the pending reports change, with the new series as `loaded_cargo`."""
    valid_reports, _ = split_valid(
        read_table(spark, source, CARGO_REPORTS), SHIPPING_STATS
    )
    batch = to_shipping_rows(
        get_latest_reports(valid_reports.drop("source")), EDITION_TIMESTAMP
    )
    reported_cargo = inputs.yearly_series(
        batch, "corridor_id", "volume_mt", years, "reported"
    )
    unchanged_cargo = "map_filter(coalesce(cargo, map()), (y, _) -> NOT map_contains_key(reported, y))"
    return (
        read_corridor_regions(spark, source)
        .join(reported_cargo, "corridor_id")
        .transform(inputs.with_cargo, source, years)
        .filter(
            "cargo IS NULL OR size(array_except(map_entries(reported), map_entries(cargo))) > 0"
        )
        .selectExpr(
            "corridor_id",
            "region",
            "cargo",
            f"map_concat({unchanged_cargo}, reported) AS loaded_cargo",
        )
    )


def _read_affected_inputs(
    spark: SparkSession, source: Source, years: YearRange
) -> DataFrame:
    """Read the scoring inputs of affected corridors, filtering out other rows before aggregating."""
    affected = materialize(find_affected_corridors(spark, source, years), "affected")
    corridor_ids = affected.select("corridor_id")
    regions = affected.select("region").distinct()
    filtered_tables = {}
    for spec, keys in (
        (ROUTE_ECONOMICS, corridor_ids),
        (SANCTION_COUNTS, corridor_ids),
        (ICE_EXTENT, regions),
    ):
        df = read_table(spark, source, spec)
        filtered_tables[spec.name] = salted_lookup_join(
            df, keys, keys.columns, spec.key, "left_semi"
        )
    return (
        affected.transform(inputs.with_ice, filtered_tables, years)
        .transform(inputs.with_sanctions, filtered_tables, years)
        .transform(inputs.with_routes, filtered_tables)
    )


def incremental_rescore(
    spark: SparkSession, source: Source, method: Method = DEFAULT_METHOD
) -> DataFrame:
    """Return the scores of affected corridors before and after applying the cargo reports.

    Revising one year changes the corridor's mean and standard deviation, so all years are rescored.
    """
    before_and_after = (
        _read_affected_inputs(spark, source, method.years)
        .selectExpr("*", "explode(array(false, true)) AS loaded")
        .withColumn("cargo", F.expr("IF(loaded, loaded_cargo, cargo)"))
    )
    return (
        score_corridors(before_and_after, method, "loaded")
        .groupBy("corridor_id", "year")
        .agg(
            F.expr("min_by(potential, loaded) AS potential_before"),
            F.expr("max_by(potential, loaded) AS potential_after"),
        )
    )


def load_cargo_and_rescore(
    store: Store,
    reports: DataFrame,
    run_time: datetime,
    method: Method = DEFAULT_METHOD,
) -> None:
    """Load cargo reports into an already scored store and recompute only the affected scores.

    Scores are written first so that a retry is safe. Loaded reports no longer register as changes,
    so in the opposite order a failure between the two writes would leave the scores stale.
    """
    tables = {
        **store.snapshot(SCORE_INPUTS),
        CARGO_REPORTS.name: drop_stale_reports(store, reports),
    }
    affected = _read_affected_inputs(store.spark, tables, method.years)
    write_scores(
        store, affected.withColumn("cargo", F.col("loaded_cargo")), run_time, method
    )
    load_cargo_reports(store, reports, run_time)
