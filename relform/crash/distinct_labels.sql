SELECT DISTINCT 'gender' AS column_name, gender AS value FROM crash_people
UNION ALL
SELECT DISTINCT 'road_user' AS column_name, road_user AS value FROM crash_people
UNION ALL
SELECT DISTINCT 'road_type' AS column_name, road_type AS value FROM crash_people
