"""Registry of read-only reports, keyed by name."""

from __future__ import annotations

from icelane.plans.cargo import against_ice, growth, totals
from icelane.plans.dashboard import findings, views
from icelane.plans.dashboard.analysis import Report
from icelane.plans.ice import profile, seasons, trends
from icelane.plans.load import ice as ice_feed
from icelane.plans.load import quality
from icelane.plans.models import cargo as cargo_models
from icelane.plans.models import ice as ice_models
from icelane.plans.models import outlook, transit, weights
from icelane.plans.routes import network, savings, spread, zones
from icelane.plans.scores import league, sanctions, structure
from icelane.plans.scoring import components, composite, rescore, score_table

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        ice_feed.ice_file_audit,
        ice_feed.ice_revision_report,
        quality.constraint_violations,
        quality.null_profile,
        quality.label_variants,
        quality.duplicate_legs,
        components.ice_index,
        components.trade_index,
        components.route_index,
        components.risk_index,
        composite.composite_index,
        composite.monthly_score,
        composite.score_input_coverage,
        composite.score_vintages,
        rescore.incremental_rescore,
        score_table.score_revision_report,
        views.dashboard_view,
        views.route_comparison_view,
        views.published_views_sql,
        findings.key_findings,
        profile.ice_profile,
        profile.ice_describe,
        profile.ice_first_rows,
        profile.ice_gaps,
        profile.approx_ice_quartiles,
        seasons.seasonal_baseline,
        seasons.seasonal_anomaly,
        seasons.seasonality_by_era,
        seasons.navigation_window,
        seasons.sailing_season_risk,
        seasons.incomplete_year_bias,
        trends.ice_trend_report,
        trends.decade_means,
        trends.ice_break_year,
        growth.cargo_growth_report,
        growth.cargo_cagr,
        growth.cargo_setbacks,
        growth.target_attainment,
        totals.cargo_reconciliation,
        totals.cargo_mix_report,
        totals.cargo_rollup,
        against_ice.ice_cargo_points,
        against_ice.ice_cargo_relation,
        against_ice.regression_line,
        savings.route_savings_report,
        savings.top_routes,
        savings.route_index_by_year,
        zones.saving_zone_summary,
        spread.approx_saving_quartiles,
        spread.route_index_interval,
        network.route_selection,
        network.selected_route_index,
        network.route_distance_check,
        network.polar_distance_estimates,
        network.multi_leg_savings,
        network.approx_port_pair_counts,
        structure.score_structure_report,
        structure.score_change_attribution,
        structure.score_audit,
        structure.index_correlation_matrix,
        league.corridor_ranking,
        league.weight_sensitivity,
        sanctions.risk_vs_score_report,
        sanctions.sanction_shock,
        ice_models.robust_ice_trend,
        ice_models.ice_gap_fill,
        ice_models.ice_forecast,
        ice_models.ice_season_clusters,
        cargo_models.cargo_driver_model,
        cargo_models.cargo_target_outlook,
        transit.transit_days_model,
        weights.learned_index_weights,
        outlook.score_outlook,
    )
}
