WITH placed AS (
    SELECT port_name, [latitude, longitude] AS place, (longitude + 360) % 360 AS degrees,
           IF(latitude >= 65 AND degrees BETWEEN 57 AND 191, degrees, NULL) AS east
    FROM ports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), unpaired AS (
    SELECT corridor_id, origin_port, dest_port, min(distance_nm) AS rival_nm,
           [[70.4, 57.0], [73.5, 80.5], [71.6, 128.9], [69.7, 170.3], [65.7, 191.0]] AS gates
    FROM route_economics
    WHERE distance_nm > 0
    GROUP BY corridor_id, origin_port, dest_port
    HAVING bool_and(route <> 'polar')
)
SELECT corridor_id, origin_port, dest_port, rival_nm,
       list_min([
           list_sum([
               2 * 3440.065 * asin(sqrt(
                   sin(radians(way[n + 1][1] - way[n][1]) / 2) ^ 2
                   + cos(radians(way[n][1])) * cos(radians(way[n + 1][1]))
                       * sin(radians(way[n + 1][2] - way[n][2]) / 2) ^ 2))
               FOR n IN range(1, len(way))
           ])
           FOR way IN [
               IF(o.east > d.east, NULL, [o.place] || [
                   g FOR g IN gates IF g[2] BETWEEN coalesce(o.east, 0) AND coalesce(d.east, 360)
               ] || [d.place]),
               IF(d.east > o.east, NULL, [d.place] || [
                   g FOR g IN gates IF g[2] BETWEEN coalesce(d.east, 0) AND coalesce(o.east, 360)
               ] || [o.place])
           ]
       ]) AS estimated_polar_nm,
       100 * (1 - estimated_polar_nm / rival_nm) AS saving_pct
FROM unpaired
JOIN placed o ON o.port_name = origin_port
JOIN placed d ON d.port_name = dest_port
