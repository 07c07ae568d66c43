WITH cleaned AS (
    SELECT crash_id, src_file, src_row, regexp_extract(src_file, '(?:^|/)(\d{4}-\d{2})/', 1) AS delivery,
           state, replace(remoteness, 'não registrado', 'Not Registered') AS remoteness, sa4_name, lga_name,
           crash_year, crash_month, dayweek,
           array_to_string(list_transform(regexp_extract_all(road_type, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS road_type,
           CASE WHEN regexp_full_match(speed_limit, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(speed_limit, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS speed_limit
    FROM crash_people
),
per_delivery AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY crash_id, delivery ORDER BY src_file, src_row) = 1
),
compared AS (
    SELECT *, lag(delivery) OVER w IS NULL
           OR state IS DISTINCT FROM lag(state) OVER w OR remoteness IS DISTINCT FROM lag(remoteness) OVER w
           OR sa4_name IS DISTINCT FROM lag(sa4_name) OVER w OR lga_name IS DISTINCT FROM lag(lga_name) OVER w
           OR crash_year IS DISTINCT FROM lag(crash_year) OVER w OR crash_month IS DISTINCT FROM lag(crash_month) OVER w
           OR dayweek IS DISTINCT FROM lag(dayweek) OVER w OR road_type IS DISTINCT FROM lag(road_type) OVER w
           OR speed_limit IS DISTINCT FROM lag(speed_limit) OVER w AS begins
    FROM per_delivery
    WINDOW w AS (PARTITION BY crash_id ORDER BY delivery)
)
SELECT crash_id, row_number() OVER w AS version, nullif(delivery, '') AS valid_from, lead(delivery) OVER w AS valid_to,
       state, remoteness, sa4_name, lga_name, crash_year, crash_month, dayweek, road_type, speed_limit
FROM compared
WHERE begins
WINDOW w AS (PARTITION BY crash_id ORDER BY delivery)
