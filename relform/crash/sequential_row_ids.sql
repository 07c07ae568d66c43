SELECT CAST(row_number() OVER (ORDER BY src_file, src_row) AS BIGINT) AS row_id, src_file, src_row FROM crash_people
