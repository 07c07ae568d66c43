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
)
SELECT * FROM areas
