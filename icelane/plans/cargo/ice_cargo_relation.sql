SELECT corridor_id, count(*) AS n_years,
       CASE WHEN count(DISTINCT mean_extent) > 1 AND count(DISTINCT volume_mt) > 1
            THEN corr(volume_mt, mean_extent) END AS r,
       CASE WHEN count(DISTINCT mean_extent) > 1
            THEN regr_slope(volume_mt, mean_extent) END AS slope,
       avg(volume_mt) - slope * avg(mean_extent) AS intercept
FROM ${ice_cargo_points}
GROUP BY corridor_id
