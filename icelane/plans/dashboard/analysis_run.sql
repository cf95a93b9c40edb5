SELECT 'ice_profile' AS report, count(*) AS n_rows FROM ${ice_profile}
UNION ALL SELECT 'ice_describe', count(*) FROM ${ice_describe}
UNION ALL SELECT 'ice_first_rows', count(*) FROM ${ice_first_rows}
UNION ALL SELECT 'ice_trend_report', count(*) FROM ${ice_trend_report}
UNION ALL SELECT 'seasonality_by_era', count(*) FROM ${seasonality_by_era}
UNION ALL SELECT 'cargo_growth_report', count(*) FROM ${cargo_growth_report}
UNION ALL SELECT 'target_attainment', count(*) FROM ${target_attainment}
UNION ALL SELECT 'route_savings_report', count(*) FROM ${route_savings_report}
UNION ALL SELECT 'score_structure_report', count(*) FROM ${score_structure_report}
UNION ALL SELECT 'index_correlation_matrix', count(*) FROM ${index_correlation_matrix}
UNION ALL SELECT 'ice_cargo_relation', count(*) FROM ${ice_cargo_relation}
UNION ALL SELECT 'regression_line', count(*) FROM ${regression_line}
UNION ALL SELECT 'risk_vs_score_report', count(*) FROM ${risk_vs_score_report}
UNION ALL SELECT 'key_findings', count(*) FROM ${key_findings}
