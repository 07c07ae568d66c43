SELECT 'gender' AS column_name, gender AS value, CAST(row_number() OVER (ORDER BY gender ASC NULLS LAST) AS INTEGER) AS position FROM (SELECT DISTINCT gender FROM crash_people)
UNION ALL
SELECT 'road_user' AS column_name, road_user AS value, CAST(row_number() OVER (ORDER BY road_user ASC NULLS LAST) AS INTEGER) AS position FROM (SELECT DISTINCT road_user FROM crash_people)
UNION ALL
SELECT 'road_type' AS column_name, road_type AS value, CAST(row_number() OVER (ORDER BY road_type ASC NULLS LAST) AS INTEGER) AS position FROM (SELECT DISTINCT road_type FROM crash_people)
