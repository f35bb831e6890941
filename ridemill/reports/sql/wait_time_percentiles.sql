WITH waits AS (
    SELECT service_name, coalesce(borough, 'Unknown') AS borough, wav_request_flag = 'Y' AS wav_requested,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM filled LEFT JOIN zones ON locationid = pulocationid WHERE pickup_datetime >= request_datetime
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY service_name, borough, wav_requested) AS trips,
           count(*) OVER (PARTITION BY service_name, borough, wav_requested ORDER BY wait) AS at_or_below
    FROM waits
)
SELECT service_name, borough, wav_requested, trips,
       min(wait) FILTER (100 * at_or_below >= 50 * trips) AS p50,
       min(wait) FILTER (100 * at_or_below >= 90 * trips) AS p90,
       min(wait) FILTER (100 * at_or_below >= 99 * trips) AS p99,
       avg((wait <= 600)::INTEGER) AS within_10_minutes
FROM ranked GROUP BY ALL
