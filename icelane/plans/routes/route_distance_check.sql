WITH placed AS (
    SELECT port_name, radians(latitude) AS north, radians(longitude) AS east
    FROM ports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT leg_id, corridor_id, route, distance_nm,
       2 * 3440.065 * asin(least(1, sqrt(
           sin((d.north - o.north) / 2) ^ 2
           + cos(o.north) * cos(d.north) * sin((d.east - o.east) / 2) ^ 2))) AS great_circle_nm,
       great_circle_nm - distance_nm AS shortfall_nm
FROM route_economics
JOIN placed o ON o.port_name = origin_port
JOIN placed d ON d.port_name = dest_port
WHERE shortfall_nm > 1
