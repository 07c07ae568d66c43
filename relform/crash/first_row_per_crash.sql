SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY src_file, src_row) AS rn FROM crash_people
) WHERE rn = 1
