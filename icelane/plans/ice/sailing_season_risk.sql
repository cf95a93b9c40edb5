SELECT region, count(*) AS n_years, avg(window_months) AS mean_months,
       min(window_months) AS shortest_months, stddev_samp(window_months) AS deviation_months,
       CASE WHEN count(*) > 1 THEN 10 * regr_slope(window_months, year) END AS months_per_decade,
       count(*) FILTER (window_months >= 4) / count(*) AS reliable_share
FROM ${navigation_window}
GROUP BY region
