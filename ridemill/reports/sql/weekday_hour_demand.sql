WITH pickups AS (
    SELECT service_name, isodow(pickup_datetime) AS weekday, hour(pickup_datetime) AS hour_no, source_file
    FROM named WHERE year(pickup_datetime) = 2022
),
grid AS (
    SELECT service_name, weekday, hour_no, such_days, count(source_file) AS trips
    FROM (SELECT DISTINCT service_name FROM pickups)
    CROSS JOIN (SELECT isodow(day) AS weekday, count(*) AS such_days FROM days_of_2022 GROUP BY ALL)
    CROSS JOIN range(24) hours(hour_no)
    LEFT JOIN pickups USING (service_name, weekday, hour_no) GROUP BY ALL
)
SELECT service_name, weekday::INTEGER AS weekday, hour_no::INTEGER AS hour_no, trips,
       trips / such_days AS trips_per_day,
       trips / sum(trips) OVER (PARTITION BY service_name) AS share
FROM grid
