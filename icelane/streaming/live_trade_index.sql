WITH winners AS (
    SELECT corridor_id, year, volume_mt
    FROM cargo_reports
    WHERE corridor_id IS NOT NULL AND year BETWEEN 2014 AND 2024 AND abs(volume_mt) < 1e7
    QUALIFY row_number() OVER (
        PARTITION BY corridor_id, year ORDER BY reported_at DESC, report_id DESC
    ) = 1
), rises AS (
    SELECT *, volume_mt - min(volume_mt) OVER (PARTITION BY corridor_id) AS rise FROM winners
)
SELECT corridor_id, year, volume_mt,
       1 / (1 + exp((avg(rise) OVER own - rise) / nullif(stddev_pop(rise) OVER own, 0)))
           AS trade_index
FROM rises
WINDOW own AS (PARTITION BY corridor_id)
