WITH cleaned AS (
    SELECT crash_id, state, crash_month, crash_year, dayweek,
           substring(time_text, 1, 5) AS time_text,
           crash_type, heavy_vehicle,
           CASE WHEN regexp_full_match(speed_limit, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(speed_limit, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS speed_limit,
           road_user, gender, age,
           replace(remoteness, 'não registrado', 'Not Registered') AS remoteness,
           sa4_name, lga_name,
           array_to_string(list_transform(regexp_extract_all(road_type, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS road_type,
           src_file, src_row
    FROM crash_people
),
genders AS (
    SELECT CAST(row_number() OVER (ORDER BY gender ASC NULLS LAST) AS INTEGER) AS gen_id, gender AS gen_name
    FROM (SELECT DISTINCT gender FROM crash_people)
),
road_users AS (
    SELECT CAST(row_number() OVER (ORDER BY road_user ASC NULLS LAST) AS INTEGER) AS rdu_id, road_user AS rdu_name
    FROM (SELECT DISTINCT road_user FROM crash_people)
),
road_types AS (
    SELECT CAST(row_number() OVER (ORDER BY road_type ASC NULLS LAST) AS INTEGER) AS rdt_id, road_type AS rdt_name
    FROM (SELECT DISTINCT road_type FROM cleaned)
),
areas AS (
    SELECT CAST(row_number() OVER (ORDER BY state ASC NULLS LAST, remoteness ASC NULLS LAST,
                                            sa4_name ASC NULLS LAST, lga_name ASC NULLS LAST) AS INTEGER) AS are_id,
           state AS are_state, remoteness AS are_national_remoteness_areas,
           sa4_name AS are_sa4_name_2016, lga_name AS are_national_lga_name_2017
    FROM (SELECT DISTINCT state, remoteness, sa4_name, lga_name FROM cleaned)
),
first_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY src_file, src_row) AS rn FROM cleaned
    ) WHERE rn = 1
),
crashes AS (
    SELECT CAST(f.crash_id AS BIGINT) AS cra_id, a.are_id AS cra_are_id, r.rdt_id AS cra_rdt_id,
           f.crash_year AS cra_year, f.crash_month AS cra_month, f.speed_limit AS cra_speed_limit,
           f.dayweek AS cra_dayweek
    FROM first_rows f
    LEFT JOIN areas a
      ON f.state IS NOT DISTINCT FROM a.are_state
     AND f.remoteness IS NOT DISTINCT FROM a.are_national_remoteness_areas
     AND f.sa4_name IS NOT DISTINCT FROM a.are_sa4_name_2016
     AND f.lga_name IS NOT DISTINCT FROM a.are_national_lga_name_2017
    LEFT JOIN road_types r ON f.road_type = r.rdt_name
),
persons AS (
    SELECT CAST(row_number() OVER (ORDER BY p.src_file, p.src_row) AS BIGINT) AS per_id,
           u.rdu_id AS per_rdu_id, g.gen_id AS per_gen_id,
           CAST(p.crash_id AS BIGINT) AS per_cra_id, p.age AS per_age
    FROM crash_people p
    LEFT JOIN genders g ON p.gender = g.gen_name
    LEFT JOIN road_users u ON p.road_user = u.rdu_name
)
SELECT 'genders' AS table_name, 'gen_id' AS column_name, CAST(gen_id AS DOUBLE) AS value, count(*) AS n_rows
FROM genders WHERE round(CAST(gen_id AS DOUBLE)) < -32768 OR round(CAST(gen_id AS DOUBLE)) > 32767 GROUP BY gen_id
UNION ALL
SELECT 'road_users' AS table_name, 'rdu_id' AS column_name, CAST(rdu_id AS DOUBLE) AS value, count(*) AS n_rows
FROM road_users WHERE round(CAST(rdu_id AS DOUBLE)) < -32768 OR round(CAST(rdu_id AS DOUBLE)) > 32767 GROUP BY rdu_id
UNION ALL
SELECT 'road_types' AS table_name, 'rdt_id' AS column_name, CAST(rdt_id AS DOUBLE) AS value, count(*) AS n_rows
FROM road_types WHERE round(CAST(rdt_id AS DOUBLE)) < -32768 OR round(CAST(rdt_id AS DOUBLE)) > 32767 GROUP BY rdt_id
UNION ALL
SELECT 'areas' AS table_name, 'are_id' AS column_name, CAST(are_id AS DOUBLE) AS value, count(*) AS n_rows
FROM areas WHERE round(CAST(are_id AS DOUBLE)) < -2147483648 OR round(CAST(are_id AS DOUBLE)) > 2147483647 GROUP BY are_id
UNION ALL
SELECT 'crashes' AS table_name, 'cra_id' AS column_name, CAST(cra_id AS DOUBLE) AS value, count(*) AS n_rows
FROM crashes WHERE round(CAST(cra_id AS DOUBLE)) < -2147483648 OR round(CAST(cra_id AS DOUBLE)) > 2147483647 GROUP BY cra_id
UNION ALL
SELECT 'crashes' AS table_name, 'cra_are_id' AS column_name, CAST(cra_are_id AS DOUBLE) AS value, count(*) AS n_rows
FROM crashes WHERE round(CAST(cra_are_id AS DOUBLE)) < -2147483648 OR round(CAST(cra_are_id AS DOUBLE)) > 2147483647 GROUP BY cra_are_id
UNION ALL
SELECT 'crashes' AS table_name, 'cra_rdt_id' AS column_name, CAST(cra_rdt_id AS DOUBLE) AS value, count(*) AS n_rows
FROM crashes WHERE round(CAST(cra_rdt_id AS DOUBLE)) < -32768 OR round(CAST(cra_rdt_id AS DOUBLE)) > 32767 GROUP BY cra_rdt_id
UNION ALL
SELECT 'crashes' AS table_name, 'cra_year' AS column_name, CAST(cra_year AS DOUBLE) AS value, count(*) AS n_rows
FROM crashes WHERE round(CAST(cra_year AS DOUBLE)) < -32768 OR round(CAST(cra_year AS DOUBLE)) > 32767 GROUP BY cra_year
UNION ALL
SELECT 'crashes' AS table_name, 'cra_month' AS column_name, CAST(cra_month AS DOUBLE) AS value, count(*) AS n_rows
FROM crashes WHERE round(CAST(cra_month AS DOUBLE)) < -32768 OR round(CAST(cra_month AS DOUBLE)) > 32767 GROUP BY cra_month
UNION ALL
SELECT 'crashes' AS table_name, 'cra_speed_limit' AS column_name, CAST(cra_speed_limit AS DOUBLE) AS value, count(*) AS n_rows
FROM crashes WHERE round(CAST(cra_speed_limit AS DOUBLE)) < -32768 OR round(CAST(cra_speed_limit AS DOUBLE)) > 32767 GROUP BY cra_speed_limit
UNION ALL
SELECT 'persons' AS table_name, 'per_id' AS column_name, CAST(per_id AS DOUBLE) AS value, count(*) AS n_rows
FROM persons WHERE round(CAST(per_id AS DOUBLE)) < -2147483648 OR round(CAST(per_id AS DOUBLE)) > 2147483647 GROUP BY per_id
UNION ALL
SELECT 'persons' AS table_name, 'per_rdu_id' AS column_name, CAST(per_rdu_id AS DOUBLE) AS value, count(*) AS n_rows
FROM persons WHERE round(CAST(per_rdu_id AS DOUBLE)) < -32768 OR round(CAST(per_rdu_id AS DOUBLE)) > 32767 GROUP BY per_rdu_id
UNION ALL
SELECT 'persons' AS table_name, 'per_gen_id' AS column_name, CAST(per_gen_id AS DOUBLE) AS value, count(*) AS n_rows
FROM persons WHERE round(CAST(per_gen_id AS DOUBLE)) < -32768 OR round(CAST(per_gen_id AS DOUBLE)) > 32767 GROUP BY per_gen_id
UNION ALL
SELECT 'persons' AS table_name, 'per_cra_id' AS column_name, CAST(per_cra_id AS DOUBLE) AS value, count(*) AS n_rows
FROM persons WHERE round(CAST(per_cra_id AS DOUBLE)) < -2147483648 OR round(CAST(per_cra_id AS DOUBLE)) > 2147483647 GROUP BY per_cra_id
UNION ALL
SELECT 'persons' AS table_name, 'per_age' AS column_name, CAST(per_age AS DOUBLE) AS value, count(*) AS n_rows
FROM persons WHERE round(CAST(per_age AS DOUBLE)) < -32768 OR round(CAST(per_age AS DOUBLE)) > 32767 GROUP BY per_age
