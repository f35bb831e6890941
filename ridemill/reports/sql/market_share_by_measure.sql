WITH totals AS (
    SELECT service_name, count(*)::DOUBLE AS trips, sum(trip_miles) AS trip_miles, sum(trip_time)::DOUBLE AS trip_time,
           sum(base_passenger_fare) AS base_passenger_fare, sum(driver_pay) AS driver_pay
    FROM filled JOIN deliveries USING (source_file) GROUP BY ALL
)
SELECT measure, service_name, total, total / nullif(sum(total) OVER (PARTITION BY measure), 0) AS share
FROM totals UNPIVOT (total FOR measure IN (trips, trip_miles, trip_time, base_passenger_fare, driver_pay))
