WITH folds AS (
    SELECT label, lower(regexp_replace(label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS fold
    FROM (
        SELECT unnest([route, origin_port, dest_port]) AS label FROM route_economics
        UNION SELECT port_name FROM ports
    )
), meanings AS (
    SELECT given.label,
           CASE WHEN bool_or(port_name = given.label) THEN given.label
                WHEN count(*) = 1 THEN min(port_name) END AS meant
    FROM folds given JOIN folds listed USING (fold) JOIN ports ON port_name = listed.label
    GROUP BY given.label
), mended AS MATERIALIZED (
    SELECT leg.* REPLACE (
               r.fold AS route,
               coalesce(o.meant, leg.origin_port) AS origin_port,
               coalesce(d.meant, leg.dest_port) AS dest_port
           ),
           coalesce(r.fold <> r.label OR o.meant <> o.label OR d.meant <> d.label, false) AS changed,
           o.meant IS NULL OR d.meant IS NULL AS is_unknown
    FROM route_economics leg
    JOIN folds r ON r.label = leg.route
    LEFT JOIN meanings o ON o.label = leg.origin_port
    LEFT JOIN meanings d ON d.label = leg.dest_port
), impossible AS (
    WITH route_economics AS (SELECT * FROM mended)
    SELECT leg_id FROM ${route_distance_check}
)
SELECT leg_id, corridor_id, route, origin_port, dest_port, changed,
       CASE WHEN is_unknown THEN 'unknown_port'
            WHEN coalesce(distance_nm, 0) <= 0 THEN 'no_distance'
            WHEN leg_id IN (SELECT leg_id FROM impossible) THEN 'too_short'
            WHEN leg_id > min(leg_id) OVER alike THEN 'duplicate'
            ELSE 'kept' END AS status
FROM mended
WINDOW alike AS (
    PARTITION BY corridor_id, year, route, origin_port, dest_port, distance_nm, distance_eca_nm,
                 avg_transit_days
)
