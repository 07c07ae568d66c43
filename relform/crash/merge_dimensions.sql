WITH cleaned AS (
    SELECT *, replace(remoteness, 'não registrado', 'Not Registered') AS clean_remoteness,
           array_to_string(list_transform(regexp_extract_all(road_type, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS clean_road_type
    FROM crash_people
),
new_genders AS (
    SELECT gender AS v FROM (SELECT DISTINCT gender FROM crash_people) m
    WHERE NOT EXISTS (SELECT 1 FROM target_genders t WHERE t.gen_name IS NOT DISTINCT FROM m.gender)
),
new_road_users AS (
    SELECT road_user AS v FROM (SELECT DISTINCT road_user FROM crash_people) m
    WHERE NOT EXISTS (SELECT 1 FROM target_road_users t WHERE t.rdu_name IS NOT DISTINCT FROM m.road_user)
),
new_road_types AS (
    SELECT clean_road_type AS v FROM (SELECT DISTINCT clean_road_type FROM cleaned) m
    WHERE NOT EXISTS (SELECT 1 FROM target_road_types t WHERE t.rdt_name IS NOT DISTINCT FROM m.clean_road_type)
),
new_areas AS (
    SELECT * FROM (SELECT DISTINCT state, clean_remoteness, sa4_name, lga_name FROM cleaned) m
    WHERE NOT EXISTS (
        SELECT 1 FROM target_areas t
        WHERE t.are_state IS NOT DISTINCT FROM m.state
          AND t.are_national_remoteness_areas IS NOT DISTINCT FROM m.clean_remoteness
          AND t.are_sa4_name_2016 IS NOT DISTINCT FROM m.sa4_name
          AND t.are_national_lga_name_2017 IS NOT DISTINCT FROM m.lga_name
    )
)
SELECT 'genders' AS table_name, CAST(gen_id AS INTEGER) AS id, gen_name AS name, false AS is_new FROM target_genders
UNION ALL
SELECT 'road_users', rdu_id, rdu_name, false FROM target_road_users
UNION ALL
SELECT 'road_types', rdt_id, rdt_name, false FROM target_road_types
UNION ALL
SELECT 'areas', are_id, coalesce(are_state, '') || ' | ' || coalesce(are_national_remoteness_areas, '') || ' | ' || coalesce(are_sa4_name_2016, '') || ' | ' || coalesce(are_national_lga_name_2017, ''), false
FROM target_areas
UNION ALL
SELECT 'genders', (SELECT coalesce(max(gen_id), 0) FROM target_genders) + row_number() OVER (ORDER BY v ASC NULLS LAST), v, true FROM new_genders
UNION ALL
SELECT 'road_users', (SELECT coalesce(max(rdu_id), 0) FROM target_road_users) + row_number() OVER (ORDER BY v ASC NULLS LAST), v, true FROM new_road_users
UNION ALL
SELECT 'road_types', (SELECT coalesce(max(rdt_id), 0) FROM target_road_types) + row_number() OVER (ORDER BY v ASC NULLS LAST), v, true FROM new_road_types
UNION ALL
SELECT 'areas', (SELECT coalesce(max(are_id), 0) FROM target_areas)
                + row_number() OVER (ORDER BY state ASC NULLS LAST, clean_remoteness ASC NULLS LAST, sa4_name ASC NULLS LAST, lga_name ASC NULLS LAST),
       coalesce(state, '') || ' | ' || coalesce(clean_remoteness, '') || ' | ' || coalesce(sa4_name, '') || ' | ' || coalesce(lga_name, ''), true
FROM new_areas
