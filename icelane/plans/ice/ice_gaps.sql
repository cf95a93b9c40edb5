WITH steps AS (
    SELECT region, year, month,
           lag(year) OVER own AS year_before, lag(month) OVER own AS month_before
    FROM ice_extent
    WHERE extent_mkm2 IS NOT NULL
    WINDOW own AS (PARTITION BY region ORDER BY year, month)
)
SELECT region,
       year_before + month_before // 12 AS start_year, month_before % 12 + 1 AS start_month,
       year - (month = 1)::INT AS end_year, (month + 10) % 12 + 1 AS end_month,
       (year::BIGINT - year_before) * 12 + month - month_before - 1 AS n_months
FROM steps
WHERE n_months > 0
