SELECT corridor_id, saving_zone, count(*) AS pairings,
       count(*) / sum(count(*)) OVER (PARTITION BY corridor_id) AS share,
       avg(saving_pct) AS mean_saving, avg(saving_days) AS mean_days_saved,
       avg(saving_eca) AS mean_eca_saved
FROM ${pairings}
WHERE saving_pct IS NOT NULL
GROUP BY corridor_id, saving_zone
