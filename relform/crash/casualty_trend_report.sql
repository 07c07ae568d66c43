WITH casualties AS (
    WITH placed AS (
        SELECT *, regexp_extract(src_file, '(?:^|/)(\d{4}-\d{2})/', 1) AS delivery,
               row_number() OVER (PARTITION BY src_file, src_row) AS copy
        FROM crash_people
    ),
    ranked AS (
        SELECT *, min(delivery) OVER (
            PARTITION BY crash_id, state, crash_month, crash_year, dayweek, time_text, crash_type, heavy_vehicle, speed_limit,
                         road_user, gender, age, remoteness, sa4_name, lga_name, road_type
        ) AS first_delivery
        FROM placed
        WHERE copy = 1
    )
    SELECT * EXCLUDE (delivery, copy, first_delivery)
    FROM ranked
    WHERE delivery = first_delivery
),
counts AS (
    SELECT crash_year, state, road_user, count(*) AS n_persons, count(DISTINCT nullif(crash_id, 0)) AS n_crashes
    FROM casualties
    GROUP BY ALL
)
SELECT now.crash_year, now.state, now.road_user, now.n_persons, now.n_crashes,
       CASE WHEN now.crash_year > (SELECT min(crash_year) FROM casualties)
            THEN now.n_persons - coalesce(past.n_persons, 0) END AS change
FROM counts AS now
LEFT JOIN counts AS past
    ON past.crash_year = now.crash_year - 1
    AND past.state IS NOT DISTINCT FROM now.state
    AND past.road_user IS NOT DISTINCT FROM now.road_user
