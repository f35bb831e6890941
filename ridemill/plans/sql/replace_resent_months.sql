WITH held AS (
    SELECT source_file, published_at, service_name, base_passenger_fare FROM resent
    QUALIFY published_at = max(published_at) OVER (PARTITION BY source_file)
    UNION ALL
    SELECT source_file, NULL, service_name, base_passenger_fare FROM filled
    WHERE source_file NOT IN (SELECT source_file FROM resent)
)
SELECT month_no, service_name, published_at, count(*) AS trips, sum(base_passenger_fare) AS fares
FROM held JOIN deliveries USING (source_file) GROUP BY ALL
