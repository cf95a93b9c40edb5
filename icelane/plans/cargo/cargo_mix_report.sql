WITH polar AS (
    SELECT corridor_id, year, cargo_type, kind.volume_mt,
           nullif(total.volume_mt, 0)::DOUBLE AS total_mt
    FROM shipping_stats kind
    LEFT JOIN (SELECT corridor_id, year, volume_mt FROM ${scored_cargo}) total
        USING (corridor_id, year)
    WHERE route = 'polar' AND kind.volume_mt IS NOT NULL
      AND cargo_type IN ('gas', 'oil', 'ore', 'containers', 'general')
), changes AS (
    SELECT this.* EXCLUDE (total_mt), this.volume_mt / this.total_mt AS share,
           (this.volume_mt - earlier.volume_mt)::DECIMAL(11, 3) AS change_mt,
           100 * change_mt / earlier.total_mt AS growth_points
    FROM polar this
    LEFT JOIN polar earlier ON earlier.corridor_id = this.corridor_id
        AND earlier.cargo_type = this.cargo_type AND earlier.year = this.year - 1
)
SELECT *, coalesce(change_mt <> 0, false) AND row_number() OVER (
    PARTITION BY corridor_id, year ORDER BY abs(change_mt) DESC NULLS LAST, cargo_type
) = 1 AS is_driver
FROM changes
