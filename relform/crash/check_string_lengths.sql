SELECT 'genders' AS table_name, 'gen_name' AS column_name, gen_name AS value, CAST(length(rtrim(gen_name, ' ')) AS INTEGER) AS length, count(*) AS n_rows
FROM target_genders WHERE length(rtrim(gen_name, ' ')) > 15 GROUP BY gen_name
UNION ALL
SELECT 'road_users' AS table_name, 'rdu_name' AS column_name, rdu_name AS value, CAST(length(rtrim(rdu_name, ' ')) AS INTEGER) AS length, count(*) AS n_rows
FROM target_road_users WHERE length(rtrim(rdu_name, ' ')) > 30 GROUP BY rdu_name
UNION ALL
SELECT 'road_types' AS table_name, 'rdt_name' AS column_name, rdt_name AS value, CAST(length(rtrim(rdt_name, ' ')) AS INTEGER) AS length, count(*) AS n_rows
FROM target_road_types WHERE length(rtrim(rdt_name, ' ')) > 30 GROUP BY rdt_name
UNION ALL
SELECT 'areas' AS table_name, 'are_state' AS column_name, are_state AS value, CAST(length(rtrim(are_state, ' ')) AS INTEGER) AS length, count(*) AS n_rows
FROM target_areas WHERE length(rtrim(are_state, ' ')) > 3 GROUP BY are_state
UNION ALL
SELECT 'areas' AS table_name, 'are_national_remoteness_areas' AS column_name, are_national_remoteness_areas AS value, CAST(length(rtrim(are_national_remoteness_areas, ' ')) AS INTEGER) AS length, count(*) AS n_rows
FROM target_areas WHERE length(rtrim(are_national_remoteness_areas, ' ')) > 30 GROUP BY are_national_remoteness_areas
UNION ALL
SELECT 'areas' AS table_name, 'are_sa4_name_2016' AS column_name, are_sa4_name_2016 AS value, CAST(length(rtrim(are_sa4_name_2016, ' ')) AS INTEGER) AS length, count(*) AS n_rows
FROM target_areas WHERE length(rtrim(are_sa4_name_2016, ' ')) > 45 GROUP BY are_sa4_name_2016
UNION ALL
SELECT 'areas' AS table_name, 'are_national_lga_name_2017' AS column_name, are_national_lga_name_2017 AS value, CAST(length(rtrim(are_national_lga_name_2017, ' ')) AS INTEGER) AS length, count(*) AS n_rows
FROM target_areas WHERE length(rtrim(are_national_lga_name_2017, ' ')) > 30 GROUP BY are_national_lga_name_2017
UNION ALL
SELECT 'crashes' AS table_name, 'cra_dayweek' AS column_name, cra_dayweek AS value, CAST(length(rtrim(cra_dayweek, ' ')) AS INTEGER) AS length, count(*) AS n_rows
FROM target_crashes WHERE length(rtrim(cra_dayweek, ' ')) > 12 GROUP BY cra_dayweek
