"""Analysis job that writes all chart datasets and the key findings summary."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from icelane.functions.literals import create_seed_table
from icelane.plans.cargo.against_ice import ice_cargo_relation, regression_line
from icelane.plans.cargo.growth import cargo_growth_report, target_attainment
from icelane.plans.dashboard.findings import key_findings
from icelane.plans.ice.profile import ice_describe, ice_first_rows, ice_profile
from icelane.plans.ice.seasons import seasonality_by_era
from icelane.plans.ice.trends import ice_trend_report
from icelane.plans.routes.savings import route_savings_report
from icelane.plans.scores.sanctions import risk_vs_score_report
from icelane.plans.scores.structure import (
    index_correlation_matrix,
    score_structure_report,
)
from icelane.session import run_concurrently
from icelane.sources.catalog import (
    CORRIDOR_METRICS,
    CORRIDORS,
    ICE_EXTENT,
    ROUTE_ECONOMICS,
    SANCTION_COUNTS,
    SHIPPING_STATS,
)
from icelane.sources.filesystem import (
    Location,
    join_path,
    require_safe_to_overwrite,
    new_working_folder,
)
from icelane.sources.store import Store
from icelane.sources.tables import Source

log = logging.getLogger(__name__)

Report = Callable[[SparkSession, Source], DataFrame]

# Ordered slowest first, so that faster reports use the idle capacity at the end of the run.
REPORTS: tuple[Report, ...] = (
    route_savings_report,
    key_findings,
    ice_describe,
    index_correlation_matrix,
    regression_line,
    ice_cargo_relation,
    score_structure_report,
    ice_trend_report,
    risk_vs_score_report,
    ice_first_rows,
    cargo_growth_report,
    seasonality_by_era,
    ice_profile,
    target_attainment,
)


def _write_report(
    spark: SparkSession, tables: Source, report: Report, output: Location
) -> int:
    report_path = require_safe_to_overwrite(
        spark, join_path(output, report.__name__), ".parquet"
    )
    report_df = report(spark, tables)
    report_df.write.parquet(report_path, mode="overwrite")
    return spark.read.schema(report_df.schema).parquet(report_path).count()


def analysis_run(
    spark: SparkSession,
    source: Source,
    store_root: Location | None = None,
    output: Location | None = None,
) -> DataFrame:
    """Write each report to its own directory under `output` and return the row counts read back.

    All reports read the same snapshot. If no scores are stored, reports that need them are empty.
    """
    store = Store(spark, store_root, source)
    tables = store.snapshot(
        [CORRIDORS, ICE_EXTENT, SHIPPING_STATS, ROUTE_ECONOMICS, SANCTION_COUNTS]
    )
    tables[CORRIDOR_METRICS.name] = store.table(CORRIDOR_METRICS).read_or_empty()
    output = output or new_working_folder(spark, "analysis")
    row_counts = run_concurrently(
        spark, [partial(_write_report, spark, tables, r, output) for r in REPORTS]
    )
    if not row_counts[REPORTS.index(risk_vs_score_report)]:
        log.warning(
            "no annual scores are stored, so the score reports are empty; run `score` first"
        )
    summary_rows = (
        {"report": report.__name__, "n_rows": count}
        for report, count in zip(REPORTS, row_counts)
    )
    return create_seed_table(spark, summary_rows, "report string, n_rows bigint")
