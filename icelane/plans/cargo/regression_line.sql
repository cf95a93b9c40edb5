WITH steps AS (
    SELECT corridor_id, min(mean_extent) AS low, max(mean_extent) AS high,
           unnest(range(50))::INT AS point_no
    FROM ${ice_cargo_points}
    GROUP BY corridor_id
    HAVING low < high
)
SELECT corridor_id, point_no, low + point_no * (high - low) / 49 AS ice_extent,
       intercept + slope * (low + point_no * (high - low) / 49) AS fitted_volume
FROM steps JOIN ${ice_cargo_relation} USING (corridor_id)
