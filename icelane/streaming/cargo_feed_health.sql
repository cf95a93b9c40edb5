SELECT reported_at::DATE AS report_date, count(*) AS deliveries,
       count(DISTINCT report_id) AS reports,
       count(DISTINCT report_id) FILTER (
           corridor_id IS NULL OR year IS NULL
           OR volume_mt IS NULL OR isnan(volume_mt) OR abs(volume_mt) >= 1e7
       ) AS unusable
FROM cargo_reports
GROUP BY report_date
