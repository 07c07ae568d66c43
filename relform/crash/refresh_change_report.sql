WITH first_rows AS (
    SELECT CAST(crash_id AS BIGINT) AS cra_id, [state, replace(remoteness, 'não registrado', 'Not Registered'), sa4_name, lga_name] AS area,
           array_to_string(list_transform(regexp_extract_all(road_type, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS road_type,
           crash_year, crash_month, dayweek,
           round(CASE WHEN regexp_full_match(speed_limit, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(speed_limit, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS speed_limit,
           count(*) OVER (PARTITION BY crash_id) AS new_persons
    FROM crash_people
    QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY src_file, src_row) = 1
),
old_rows AS (
    SELECT c.cra_id, [a.are_state, a.are_national_remoteness_areas, a.are_sa4_name_2016, a.are_national_lga_name_2017] AS area,
           t.rdt_name, c.cra_year, c.cra_month, c.cra_dayweek, c.cra_speed_limit
    FROM target_crashes c
    LEFT JOIN target_areas a ON a.are_id = c.cra_are_id
    LEFT JOIN target_road_types t ON t.rdt_id = c.cra_rdt_id
),
compared AS (
    SELECT o.cra_id, bool_or(n.cra_id IS NOT NULL) AS stays,
           bool_or(o.area IS DISTINCT FROM n.area) AS area,
           bool_or(o.rdt_name IS DISTINCT FROM n.road_type) AS road_type,
           bool_or(o.cra_year IS DISTINCT FROM n.crash_year) AS year,
           bool_or(o.cra_month IS DISTINCT FROM n.crash_month) AS month,
           bool_or(o.cra_dayweek IS DISTINCT FROM n.dayweek) AS dayweek,
           bool_or(o.cra_speed_limit IS DISTINCT FROM n.speed_limit) AS speed_limit
    FROM old_rows o LEFT JOIN first_rows n ON n.cra_id = o.cra_id
    GROUP BY o.cra_id
),
listed AS (
    SELECT cra_id, stays, list_filter([
        CASE WHEN area THEN 'area' END, CASE WHEN road_type THEN 'road_type' END, CASE WHEN year THEN 'year' END,
        CASE WHEN month THEN 'month' END, CASE WHEN dayweek THEN 'dayweek' END, CASE WHEN speed_limit THEN 'speed_limit' END
    ], lambda name: name IS NOT NULL) AS found
    FROM compared
)
SELECT coalesce(l.cra_id, n.cra_id) AS cra_id,
       CASE WHEN l.cra_id IS NULL THEN 'added' WHEN NOT l.stays THEN 'removed' WHEN len(l.found) > 0 THEN 'changed' ELSE 'same' END AS change,
       CASE WHEN l.stays THEN l.found ELSE [] END AS differs,
       coalesce((SELECT count(*) FROM target_persons p WHERE p.per_cra_id = coalesce(l.cra_id, n.cra_id)), 0) AS old_persons,
       coalesce(n.new_persons, 0) AS new_persons
FROM listed l FULL JOIN first_rows n ON n.cra_id = l.cra_id
