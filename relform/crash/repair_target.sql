WITH genders_once AS (SELECT *, count(*) AS copies FROM target_genders GROUP BY ALL),
genders_judged AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY gen_id) > 1 THEN 'repeated_id'
                   WHEN gen_id IS NULL OR gen_name IS NULL OR length(rtrim(gen_name, ' ')) > 15 THEN 'invalid' END AS fault
    FROM genders_once
),
genders_done AS (
    SELECT *, CASE WHEN fault IS NULL AND gen_id > min(gen_id) FILTER (fault IS NULL) OVER (PARTITION BY gen_name) THEN 'merged' ELSE fault END AS reason
    FROM genders_judged
),
road_users_once AS (SELECT *, count(*) AS copies FROM target_road_users GROUP BY ALL),
road_users_judged AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY rdu_id) > 1 THEN 'repeated_id'
                   WHEN rdu_id IS NULL OR rdu_name IS NULL OR length(rtrim(rdu_name, ' ')) > 30 THEN 'invalid' END AS fault
    FROM road_users_once
),
road_users_done AS (
    SELECT *, CASE WHEN fault IS NULL AND rdu_id > min(rdu_id) FILTER (fault IS NULL) OVER (PARTITION BY rdu_name) THEN 'merged' ELSE fault END AS reason
    FROM road_users_judged
),
road_types_once AS (SELECT *, count(*) AS copies FROM target_road_types GROUP BY ALL),
road_types_judged AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY rdt_id) > 1 THEN 'repeated_id'
                   WHEN rdt_id IS NULL OR rdt_name IS NULL OR length(rtrim(rdt_name, ' ')) > 30 THEN 'invalid' END AS fault
    FROM road_types_once
),
road_types_done AS (
    SELECT *, CASE WHEN fault IS NULL AND rdt_id > min(rdt_id) FILTER (fault IS NULL) OVER (PARTITION BY rdt_name) THEN 'merged' ELSE fault END AS reason
    FROM road_types_judged
),
areas_once AS (SELECT *, count(*) AS copies FROM target_areas GROUP BY ALL),
areas_judged AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY are_id) > 1 THEN 'repeated_id'
                   WHEN are_id IS NULL OR are_state IS NULL OR length(rtrim(are_state, ' ')) > 3 OR length(rtrim(are_national_remoteness_areas, ' ')) > 30 OR length(rtrim(are_sa4_name_2016, ' ')) > 45 OR length(rtrim(are_national_lga_name_2017, ' ')) > 30 THEN 'invalid' END AS fault
    FROM areas_once
),
areas_done AS (
    SELECT *, CASE WHEN fault IS NULL AND are_id > min(are_id) FILTER (fault IS NULL) OVER (PARTITION BY are_state, are_national_remoteness_areas, are_sa4_name_2016, are_national_lga_name_2017) THEN 'merged' ELSE fault END AS reason
    FROM areas_judged
),
crashes_once AS (SELECT *, count(*) AS copies FROM target_crashes GROUP BY ALL),
crashes_done AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY cra_id) > 1 THEN 'repeated_id'
                   WHEN cra_id IS NULL OR cra_are_id IS NULL OR cra_rdt_id IS NULL OR cra_year IS NULL OR cra_month IS NULL OR cra_dayweek IS NULL OR length(rtrim(cra_dayweek, ' ')) > 12 THEN 'invalid'
                   WHEN cra_are_id NOT IN (SELECT are_id FROM areas_judged WHERE fault IS NULL) OR cra_rdt_id NOT IN (SELECT rdt_id FROM road_types_judged WHERE fault IS NULL) THEN 'orphan' END AS reason
    FROM crashes_once
),
persons_once AS (SELECT *, count(*) AS copies FROM target_persons GROUP BY ALL),
persons_done AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY per_id) > 1 THEN 'repeated_id'
                   WHEN per_id IS NULL OR per_rdu_id IS NULL OR per_gen_id IS NULL OR per_cra_id IS NULL OR per_age IS NULL THEN 'invalid'
                   WHEN per_rdu_id NOT IN (SELECT rdu_id FROM road_users_judged WHERE fault IS NULL) OR per_gen_id NOT IN (SELECT gen_id FROM genders_judged WHERE fault IS NULL) OR per_cra_id NOT IN (SELECT cra_id FROM crashes_done WHERE reason IS NULL) THEN 'orphan' END AS reason
    FROM persons_once
)
SELECT 'genders' AS table_name, CAST(gen_id AS BIGINT) AS id, reason FROM genders_done WHERE reason IS NOT NULL
UNION ALL
SELECT 'genders', gen_id, 'copy' FROM (SELECT gen_id, unnest(range(copies - 1)) FROM genders_once)
UNION ALL
SELECT 'road_users' AS table_name, CAST(rdu_id AS BIGINT) AS id, reason FROM road_users_done WHERE reason IS NOT NULL
UNION ALL
SELECT 'road_users', rdu_id, 'copy' FROM (SELECT rdu_id, unnest(range(copies - 1)) FROM road_users_once)
UNION ALL
SELECT 'road_types' AS table_name, CAST(rdt_id AS BIGINT) AS id, reason FROM road_types_done WHERE reason IS NOT NULL
UNION ALL
SELECT 'road_types', rdt_id, 'copy' FROM (SELECT rdt_id, unnest(range(copies - 1)) FROM road_types_once)
UNION ALL
SELECT 'areas' AS table_name, CAST(are_id AS BIGINT) AS id, reason FROM areas_done WHERE reason IS NOT NULL
UNION ALL
SELECT 'areas', are_id, 'copy' FROM (SELECT are_id, unnest(range(copies - 1)) FROM areas_once)
UNION ALL
SELECT 'crashes' AS table_name, CAST(cra_id AS BIGINT) AS id, reason FROM crashes_done WHERE reason IS NOT NULL
UNION ALL
SELECT 'crashes', cra_id, 'copy' FROM (SELECT cra_id, unnest(range(copies - 1)) FROM crashes_once)
UNION ALL
SELECT 'persons' AS table_name, CAST(per_id AS BIGINT) AS id, reason FROM persons_done WHERE reason IS NOT NULL
UNION ALL
SELECT 'persons', per_id, 'copy' FROM (SELECT per_id, unnest(range(copies - 1)) FROM persons_once)
