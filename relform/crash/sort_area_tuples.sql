SELECT CAST(row_number() OVER (ORDER BY state ASC NULLS LAST, remoteness ASC NULLS LAST,
                                        sa4_name ASC NULLS LAST, lga_name ASC NULLS LAST) AS INTEGER) AS position,
       state, remoteness, sa4_name, lga_name
FROM (SELECT DISTINCT state, remoteness, sa4_name, lga_name FROM crash_people)
