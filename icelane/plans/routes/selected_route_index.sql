WITH chosen AS MATERIALIZED (SELECT * FROM ${route_selection} WHERE selected),
     counted AS (SELECT corridor_id, count(*) AS pairs FROM chosen GROUP BY corridor_id),
     means AS (
         SELECT corridor_id, count(*) AS n, avg(saving_pct) AS mean_saving
         FROM ${pairings} JOIN chosen USING (corridor_id, origin_port, dest_port)
         GROUP BY corridor_id
     ),
     unfiltered AS (SELECT corridor_id, route_index FROM ${route_index} WHERE year = 2024)
SELECT corridor_id, coalesce(pairs, 0) AS selected_pairs, coalesce(n, 0) AS pairings, mean_saving,
       IF(pairs IS NULL, 0.5, 1 / (1 + exp(-(mean_saving - 25) / 15))) AS selected_index,
       route_index AS unfiltered_index
FROM unfiltered LEFT JOIN counted USING (corridor_id) LEFT JOIN means USING (corridor_id)
