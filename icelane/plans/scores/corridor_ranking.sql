WITH ranked AS (
    SELECT corridor_id, year, potential,
           rank() OVER (PARTITION BY year ORDER BY potential DESC) AS score_rank,
           count(*) OVER (PARTITION BY year) AS n_ranked
    FROM ${current_scores}
    WHERE potential IS NOT NULL
)
SELECT b.*, a.score_rank - b.score_rank AS places_gained
FROM ranked b LEFT JOIN ranked a ON a.corridor_id = b.corridor_id AND a.year::BIGINT + 1 = b.year
