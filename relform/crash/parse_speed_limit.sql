SELECT src_file, src_row, speed_limit AS raw_speed_limit, CASE WHEN regexp_full_match(speed_limit, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(speed_limit, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS speed_limit FROM crash_people
