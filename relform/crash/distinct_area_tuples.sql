SELECT state, remoteness, sa4_name, lga_name, count(*) AS n_rows FROM crash_people GROUP BY state, remoteness, sa4_name, lga_name
