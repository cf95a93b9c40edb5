-- The data lines of files that have both columns, with the reason why a line is rejected.
WITH picked AS (
    SELECT file_id, line_no, line, len(fields) > len(names) AS too_long,
           [
               CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(text AS DOUBLE)) THEN text END
               FOR text IN [fields[year_at], fields[extent_at]]
           ] AS numbers
    FROM ${ice_content_lines} JOIN ${ice_headers} USING (file_id)
    WHERE NOT is_header AND year_at IS NOT NULL AND extent_at IS NOT NULL
)
SELECT file_id, line_no, line,
       try_cast(trunc(numbers[1]::DOUBLE) AS INT) AS year,
       numbers[2] AS extent_text,
       CASE WHEN too_long THEN 'too_many_fields'
            WHEN year IS NULL THEN 'bad_year'
            WHEN extent_text IS NULL THEN 'bad_extent'
            WHEN NOT (extent_text::DOUBLE > 0 AND extent_text::DOUBLE < 25) THEN 'out_of_range'
       END AS reason
FROM picked
