SELECT corridor_id, count(*) AS n_years,
       (exp(regr_slope(ln(volume_mt), year)) - 1) * 100 AS growth_pct,
       exp(regr_intercept(ln(volume_mt), year - 2030)) AS forecast_2030_mt,
       round(forecast_2030_mt, 3) >= 150 AS on_track
FROM ${scored_cargo}
WHERE year BETWEEN 2014 AND 2024 AND volume_mt > 0
GROUP BY corridor_id
HAVING n_years >= 5
