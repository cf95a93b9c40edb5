SELECT file_id, line_no, reason, line FROM ${ice_judged_lines} WHERE reason IS NOT NULL
