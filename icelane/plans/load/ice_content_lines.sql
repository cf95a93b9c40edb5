-- The lines of well-named files that are neither blank nor comments, cut into trimmed values.
WITH texts AS (
    SELECT file_id, regexp_split_to_array(body, '\r\n|\r|\n') AS lines
    FROM ice_files
    WHERE regexp_full_match(file_name, 'N_(0[1-9]|1[0-2])_extent_v4\.0\.csv')
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM texts
)
SELECT file_id, line_no, line,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       [
           regexp_replace(
               replace(regexp_extract(field, '^ *"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_replace(field, '^ *"(?:[^"]|"")*"?', ''),
               '^\s+|\s+$', '', 'g')
           FOR field IN regexp_extract_all(',' || line, ',( *"(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
       ] AS fields
FROM numbered
WHERE NOT regexp_full_match(line, '\s*') AND NOT starts_with(line, '#')
