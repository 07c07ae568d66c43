SELECT 'genders' AS table_name, CAST(gen_id AS BIGINT) AS key_value, count(*) AS n_rows
FROM target_genders GROUP BY gen_id HAVING count(*) > 1 OR gen_id IS NULL
UNION ALL
SELECT 'road_users' AS table_name, CAST(rdu_id AS BIGINT) AS key_value, count(*) AS n_rows
FROM target_road_users GROUP BY rdu_id HAVING count(*) > 1 OR rdu_id IS NULL
UNION ALL
SELECT 'road_types' AS table_name, CAST(rdt_id AS BIGINT) AS key_value, count(*) AS n_rows
FROM target_road_types GROUP BY rdt_id HAVING count(*) > 1 OR rdt_id IS NULL
UNION ALL
SELECT 'areas' AS table_name, CAST(are_id AS BIGINT) AS key_value, count(*) AS n_rows
FROM target_areas GROUP BY are_id HAVING count(*) > 1 OR are_id IS NULL
UNION ALL
SELECT 'crashes' AS table_name, CAST(cra_id AS BIGINT) AS key_value, count(*) AS n_rows
FROM target_crashes GROUP BY cra_id HAVING count(*) > 1 OR cra_id IS NULL
UNION ALL
SELECT 'persons' AS table_name, CAST(per_id AS BIGINT) AS key_value, count(*) AS n_rows
FROM target_persons GROUP BY per_id HAVING count(*) > 1 OR per_id IS NULL
