-- The most recently written annual score of each corridor and year.
SELECT *
FROM corridor_metrics
WHERE month IS NULL
QUALIFY metric_id = max(metric_id) OVER (PARTITION BY corridor_id, year)
