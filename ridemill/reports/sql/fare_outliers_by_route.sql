SELECT source_file, hvfhs_license_num, pickup_datetime, pulocationid, dolocationid, base_passenger_fare,
       count(*) OVER route AS route_trips, quantile_disc(base_passenger_fare, 0.5) OVER route AS median_fare
FROM trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND isfinite(base_passenger_fare)
    AND base_passenger_fare > 0
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY route_trips >= 5 AND (base_passenger_fare > 4 * median_fare OR base_passenger_fare < median_fare / 4)
