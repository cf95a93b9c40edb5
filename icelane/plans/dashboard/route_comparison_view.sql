WITH maxima AS (
    SELECT corridor_id, origin_port, dest_port,
           max(distance_nm) FILTER (route <> 'polar') AS dist_current_nm,
           max(distance_nm) FILTER (route = 'polar') AS dist_polar_nm,
           max(avg_transit_days) FILTER (route <> 'polar') AS days_current,
           max(avg_transit_days) FILTER (route = 'polar') AS days_polar
    FROM route_economics
    GROUP BY corridor_id, origin_port, dest_port
)
SELECT *, rank() OVER (PARTITION BY corridor_id ORDER BY saving_pct DESC NULLS LAST) AS saving_rank
FROM ${compared_savings}
