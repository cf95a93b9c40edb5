"""Summary of the key findings from the analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from icelane.operators.keyed import union_all
from icelane.operators.timeseries import summarize_series
from icelane.plans.cargo.growth import cargo_cagr
from icelane.plans.datasets import (
    read_corridor_regions,
    read_latest_scores,
    join_by_region,
)
from icelane.plans.ice.trends import compute_region_trends
from icelane.plans.routes.pairings import port_pair_label
from icelane.plans.routes.savings import top_routes
from icelane.sources.tables import Source


def _build_findings_section(
    df: DataFrame, section_name: str, *findings: tuple[str, str, str]
) -> DataFrame:
    """Unpivot `df` to one row per finding, each given as (metric, label, value) SQL expressions."""
    findings_sql = ", ".join(
        f"struct({metric} AS metric, string({label}) AS label, double({value}) AS value)"
        for metric, label, value in findings
    )
    return df.selectExpr(
        "corridor_id", f"'{section_name}' AS section", f"inline(array({findings_sql}))"
    )


def key_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each corridor's ice trend, cargo growth, top routes, and first, last and peak score.

    Findings with a null value are omitted.
    """
    corridors = read_corridor_regions(spark, source)
    scores = read_latest_scores(spark, source, "potential")
    ice_findings = _build_findings_section(
        join_by_region(
            corridors, compute_region_trends(spark, source), corridors, "inner"
        ),
        "ice",
        ("'trend_per_decade'", "NULL", "slope_per_decade"),
    )
    cargo_findings = _build_findings_section(
        cargo_cagr(spark, source),
        "cargo",
        ("'first'", "first_year", "first_volume"),
        ("'last'", "last_year", "last_volume"),
        ("'cagr'", "NULL", "cagr_pct"),
    )
    route_findings = _build_findings_section(
        top_routes(spark, source).withColumn("ports", port_pair_label()),
        "routes",
        ("concat('top_', place)", "ports", "saving_pct"),
    )
    score_findings = _build_findings_section(
        summarize_series(scores, ["corridor_id"], "year", "potential"),
        "score",
        *(
            (f"'{metric}'", f"{metric}_period", f"{metric}_value")
            for metric in ("first", "last", "peak")
        ),
    )
    filtered_sections = [
        df.join(corridors, "corridor_id", "left_semi")
        for df in (cargo_findings, route_findings, score_findings)
    ]
    return union_all([ice_findings, *filtered_sections]).filter("value IS NOT NULL")
