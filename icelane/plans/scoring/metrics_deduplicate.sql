SELECT *, count(*) OVER own AS versions,
       (max(potential) OVER own - min(potential) OVER own)::DECIMAL(7, 4) AS potential_spread
FROM corridor_metrics
WINDOW own AS (PARTITION BY corridor_id, year, month)
QUALIFY metric_id = max(metric_id) OVER own
