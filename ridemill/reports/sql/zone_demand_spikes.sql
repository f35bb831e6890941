WITH daily AS (
    SELECT pulocationid, pickup_datetime::DATE AS pickup_date, count(*) AS trips
    FROM trips WHERE year(pickup_datetime) = 2022 AND pulocationid IS NOT NULL GROUP BY ALL
)
SELECT d.pulocationid, d.pickup_date, d.trips, coalesce(sum(earlier.trips), 0) / 28 AS baseline
FROM daily d LEFT JOIN daily earlier
    ON earlier.pulocationid = d.pulocationid AND d.pickup_date - earlier.pickup_date BETWEEN 1 AND 28
WHERE d.pickup_date >= DATE '2022-01-29'
GROUP BY d.pulocationid, d.pickup_date, d.trips HAVING d.trips >= 2 * baseline + 3
