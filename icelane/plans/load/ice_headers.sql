-- Each file's normalised column names, and where the year and the extent stand among them.
SELECT file_id,
       [replace(replace(lower(field), '-', '_'), ' ', '_') FOR field IN fields] AS names,
       list_position([contains(lower(field), 'year') FOR field IN fields], true) AS year_at,
       list_position([contains(lower(field), 'extent') FOR field IN fields], true) AS extent_at
FROM ${ice_content_lines}
WHERE is_header
