WITH events AS (
    SELECT pulocationid AS locationid, pickup_datetime AS instant, 1 AS change FROM trips
    UNION ALL SELECT dolocationid, dropoff_datetime, -1 FROM trips
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY locationid, instant::DATE ORDER BY instant) AS excess
    FROM events WHERE locationid IS NOT NULL AND instant IS NOT NULL
)
SELECT locationid, instant::DATE AS trip_date, count(*) FILTER (change = 1) AS departures,
       count(*) FILTER (change = -1) AS arrivals, greatest(max(excess), 0)::BIGINT AS peak_shortfall
FROM levels GROUP BY ALL
