WITH rides AS (
    SELECT service_name, pickup_datetime AS began, dropoff_datetime AS ended FROM named
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS
),
changes AS (
    SELECT service_name, began AS instant, 1 AS change FROM rides
    UNION ALL SELECT service_name, ended, -1 FROM rides
    UNION ALL SELECT service_name, ended::DATE, 0 FROM rides
),
levels AS (SELECT *, (sum(change) OVER (PARTITION BY service_name ORDER BY instant))::BIGINT AS level FROM changes)
SELECT service_name, instant::DATE AS trip_date, level AS peak_trips, instant AS peak_at FROM levels WHERE level > 0
QUALIFY row_number() OVER (PARTITION BY service_name, instant::DATE ORDER BY level DESC, instant) = 1
