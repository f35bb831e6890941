SELECT pulocationid, time_bucket(INTERVAL 30 MINUTES, pickup_datetime) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trips, sum(base_passenger_fare) AS fares
FROM filled CROSS JOIN (VALUES (0), (30)) shifts(earlier)
WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL GROUP BY pulocationid, window_start
