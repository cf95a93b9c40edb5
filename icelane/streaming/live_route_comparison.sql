WITH maxima AS (
    SELECT corridor_id, origin_port, dest_port,
           max(distance_nm) FILTER (route <> 'polar') AS dist_current_nm,
           max(distance_nm) FILTER (route = 'polar') AS dist_polar_nm,
           max(quoted_at) AS last_quoted_at
    FROM route_quotes
    WHERE corridor_id IS NOT NULL AND route IS NOT NULL
    GROUP BY corridor_id, origin_port, dest_port
)
SELECT * EXCLUDE (last_quoted_at), last_quoted_at FROM ${compared_savings}
