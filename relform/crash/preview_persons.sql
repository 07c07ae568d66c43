SELECT CAST(p.per_id AS BIGINT) AS per_id, g.gen_name, u.rdu_name,
       CAST(c.cra_year AS SMALLINT) AS cra_year, CAST(c.cra_month AS SMALLINT) AS cra_month, t.rdt_name, a.are_state
FROM target_persons p
JOIN target_genders g ON p.per_gen_id = g.gen_id
JOIN target_road_users u ON p.per_rdu_id = u.rdu_id
JOIN target_crashes c ON p.per_cra_id = c.cra_id
JOIN target_road_types t ON c.cra_rdt_id = t.rdt_id
JOIN target_areas a ON c.cra_are_id = a.are_id
ORDER BY p.per_id
LIMIT 10
