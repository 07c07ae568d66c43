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
people AS (
    SELECT crash_year, state, road_user, gender, CASE WHEN age >= 0 THEN age - age % 10 END AS age_from, lga_name
    FROM casualties
),
first_round AS (
    SELECT *, count(*) OVER (PARTITION BY crash_year, state, road_user, gender, age_from, lga_name) AS n FROM people
),
second_round AS (
    SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY crash_year, state, road_user, gender, age_from) AS n FROM first_round WHERE n < 5
),
third_round AS (
    SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY crash_year, state, road_user, gender) AS n FROM second_round WHERE n < 5
),
fourth_round AS (
    SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY crash_year, state, road_user) AS n FROM third_round WHERE n < 5
)
SELECT 1 AS detail, crash_year, state, road_user, gender, age_from, lga_name, count(*) AS n_persons FROM first_round WHERE n >= 5 GROUP BY ALL
UNION ALL
SELECT 2, crash_year, state, road_user, gender, age_from, NULL, count(*) FROM second_round WHERE n >= 5 GROUP BY ALL
UNION ALL
SELECT 3, crash_year, state, road_user, gender, NULL, NULL, count(*) FROM third_round WHERE n >= 5 GROUP BY ALL
UNION ALL
SELECT 4, crash_year, state, road_user, NULL, NULL, NULL, count(*) FROM fourth_round WHERE n >= 5 GROUP BY ALL
