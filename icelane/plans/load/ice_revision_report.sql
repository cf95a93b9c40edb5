SELECT region,
       count(*) FILTER (old.region IS NULL) AS n_new,
       count(*) FILTER (old.extent_mkm2 = fed.extent_mkm2) AS n_same,
       count(*) - n_new - n_same AS n_revised,
       max(abs(fed.extent_mkm2 - old.extent_mkm2))::DECIMAL(9, 4) AS largest_change
FROM ${ice_records} fed LEFT JOIN ice_extent old USING (region, year, month)
WHERE wins
GROUP BY region
