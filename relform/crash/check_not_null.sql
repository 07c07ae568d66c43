SELECT 'genders' AS table_name, 'gen_id' AS column_name, count(*) AS n_null FROM target_genders WHERE gen_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'genders' AS table_name, 'gen_name' AS column_name, count(*) AS n_null FROM target_genders WHERE gen_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'road_users' AS table_name, 'rdu_id' AS column_name, count(*) AS n_null FROM target_road_users WHERE rdu_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'road_users' AS table_name, 'rdu_name' AS column_name, count(*) AS n_null FROM target_road_users WHERE rdu_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'road_types' AS table_name, 'rdt_id' AS column_name, count(*) AS n_null FROM target_road_types WHERE rdt_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'road_types' AS table_name, 'rdt_name' AS column_name, count(*) AS n_null FROM target_road_types WHERE rdt_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'areas' AS table_name, 'are_id' AS column_name, count(*) AS n_null FROM target_areas WHERE are_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'areas' AS table_name, 'are_state' AS column_name, count(*) AS n_null FROM target_areas WHERE are_state IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'crashes' AS table_name, 'cra_id' AS column_name, count(*) AS n_null FROM target_crashes WHERE cra_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'crashes' AS table_name, 'cra_are_id' AS column_name, count(*) AS n_null FROM target_crashes WHERE cra_are_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'crashes' AS table_name, 'cra_rdt_id' AS column_name, count(*) AS n_null FROM target_crashes WHERE cra_rdt_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'crashes' AS table_name, 'cra_year' AS column_name, count(*) AS n_null FROM target_crashes WHERE cra_year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'crashes' AS table_name, 'cra_month' AS column_name, count(*) AS n_null FROM target_crashes WHERE cra_month IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'crashes' AS table_name, 'cra_dayweek' AS column_name, count(*) AS n_null FROM target_crashes WHERE cra_dayweek IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'persons' AS table_name, 'per_id' AS column_name, count(*) AS n_null FROM target_persons WHERE per_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'persons' AS table_name, 'per_rdu_id' AS column_name, count(*) AS n_null FROM target_persons WHERE per_rdu_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'persons' AS table_name, 'per_gen_id' AS column_name, count(*) AS n_null FROM target_persons WHERE per_gen_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'persons' AS table_name, 'per_cra_id' AS column_name, count(*) AS n_null FROM target_persons WHERE per_cra_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'persons' AS table_name, 'per_age' AS column_name, count(*) AS n_null FROM target_persons WHERE per_age IS NULL HAVING count(*) > 0
