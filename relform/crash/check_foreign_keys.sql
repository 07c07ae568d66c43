SELECT 'crashes' AS table_name, 'cra_are_id' AS column_name, CAST(c.cra_are_id AS BIGINT) AS missing_value, count(*) AS n_rows
FROM target_crashes c WHERE c.cra_are_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM target_areas p WHERE p.are_id = c.cra_are_id)
GROUP BY c.cra_are_id
UNION ALL
SELECT 'crashes' AS table_name, 'cra_rdt_id' AS column_name, CAST(c.cra_rdt_id AS BIGINT) AS missing_value, count(*) AS n_rows
FROM target_crashes c WHERE c.cra_rdt_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM target_road_types p WHERE p.rdt_id = c.cra_rdt_id)
GROUP BY c.cra_rdt_id
UNION ALL
SELECT 'persons' AS table_name, 'per_rdu_id' AS column_name, CAST(c.per_rdu_id AS BIGINT) AS missing_value, count(*) AS n_rows
FROM target_persons c WHERE c.per_rdu_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM target_road_users p WHERE p.rdu_id = c.per_rdu_id)
GROUP BY c.per_rdu_id
UNION ALL
SELECT 'persons' AS table_name, 'per_gen_id' AS column_name, CAST(c.per_gen_id AS BIGINT) AS missing_value, count(*) AS n_rows
FROM target_persons c WHERE c.per_gen_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM target_genders p WHERE p.gen_id = c.per_gen_id)
GROUP BY c.per_gen_id
UNION ALL
SELECT 'persons' AS table_name, 'per_cra_id' AS column_name, CAST(c.per_cra_id AS BIGINT) AS missing_value, count(*) AS n_rows
FROM target_persons c WHERE c.per_cra_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM target_crashes p WHERE p.cra_id = c.per_cra_id)
GROUP BY c.per_cra_id
