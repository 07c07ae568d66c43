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
