SELECT time_text AS raw_time_text, substring(time_text, 1, 5) AS time_text FROM (SELECT DISTINCT time_text FROM crash_people)
