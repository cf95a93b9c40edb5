SELECT leg_id, corridor_id,
       min(leg_id) OVER alike AS original_leg_id, count(*) OVER alike AS entries
FROM route_economics
WINDOW alike AS (
    PARTITION BY corridor_id, year, route, origin_port, dest_port,
                 distance_nm, distance_eca_nm, avg_transit_days
)
QUALIFY leg_id > original_leg_id
