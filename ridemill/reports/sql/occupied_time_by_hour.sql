WITH touched AS (
    SELECT service_name, pickup_datetime, dropoff_datetime,
           unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
    FROM named WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS
)
SELECT service_name, hour_start, count(*) AS trips,
       sum(epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR))
           - epoch_us(greatest(pickup_datetime, hour_start)))
           / 1e6 AS occupied_seconds
FROM touched GROUP BY ALL
