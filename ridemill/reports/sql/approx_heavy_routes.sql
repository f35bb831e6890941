SELECT pulocationid, dolocationid, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY pulocationid, dolocationid
QUALIFY 500 * estimated_trips >= total_trips
