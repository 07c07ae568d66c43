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
)
SELECT * FROM cleaned
