WITH decades AS (
    SELECT region, (floor(year / 10) * 10)::INT AS decade,
           count(anomaly_mkm2) AS n_values, avg(anomaly_mkm2) AS mean_anomaly
    FROM ice_extent
    GROUP BY region, decade
)
SELECT decades.*, decades.mean_anomaly / nullif(base.mean_anomaly, 0) AS ratio_to_base
FROM decades LEFT JOIN decades base ON base.region = decades.region AND base.decade = 2000
