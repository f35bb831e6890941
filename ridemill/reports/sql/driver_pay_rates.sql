SELECT service_name, hour(pickup_datetime)::INTEGER AS hour_no, count(*) AS trips,
       sum(driver_pay) / sum(trip_miles) AS pay_per_mile, 3600 * sum(driver_pay) / sum(trip_time) AS pay_per_hour,
       quantile_disc(3600 * driver_pay / trip_time, 0.5) AS median_pay_per_hour
FROM named
WHERE pickup_datetime IS NOT NULL AND isfinite(driver_pay) AND isfinite(trip_miles)
  AND driver_pay > 0 AND trip_miles > 0 AND trip_time > 0
GROUP BY ALL
