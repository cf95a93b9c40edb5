WITH cells AS (
    SELECT region,
           unnest(['year', 'month', 'extent_mkm2', 'anomaly_mkm2']) AS column_name,
           unnest([year::DOUBLE, month, extent_mkm2, anomaly_mkm2]) AS x
    FROM ice_extent
)
SELECT region, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM cells
GROUP BY region, column_name
