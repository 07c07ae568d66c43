WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY src_file, src_row) AS place FROM crash_people
),
first_rows AS (
    SELECT crash_id, state, crash_year, crash_month,
           array_to_string(list_transform(regexp_extract_all(road_type, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS road_type,
           CASE WHEN regexp_full_match(speed_limit, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(speed_limit, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS speed_limit
    FROM ranked WHERE place = 1
),
counted AS (
    SELECT crash_id, count(*) AS n_persons, min(age) FILTER (age >= 0) AS youngest, max(age) FILTER (age >= 0) AS oldest,
           nullif(max(regexp_extract(src_file, '(?:^|/)(\d{4}-\d{2})/', 1)), '') AS last_delivery
    FROM crash_people GROUP BY crash_id
)
SELECT * FROM first_rows JOIN counted USING (crash_id)
