WITH lines AS (
    SELECT file_id, count(*) AS n FROM ${ice_content_lines} WHERE NOT is_header GROUP BY file_id
), valid AS (
    SELECT file_id, count(*) AS n FROM ${ice_judged_lines} WHERE reason IS NULL GROUP BY file_id
)
SELECT file_id,
       CASE WHEN NOT regexp_full_match(file_name, 'N_(0[1-9]|1[0-2])_extent_v4\.0\.csv')
                THEN 'bad_name'
            WHEN body IS NULL THEN 'missing'
            WHEN names IS NULL THEN 'empty'
            WHEN year_at IS NULL OR extent_at IS NULL THEN 'no_columns'
            WHEN valid.n IS NULL THEN 'no_records'
            ELSE 'ok' END AS status,
       names[year_at] AS year_column,
       names[extent_at] AS extent_column,
       coalesce(lines.n, 0) AS data_lines,
       coalesce(valid.n, 0) AS records
FROM ice_files
LEFT JOIN ${ice_headers} USING (file_id)
LEFT JOIN lines USING (file_id)
LEFT JOIN valid USING (file_id)
