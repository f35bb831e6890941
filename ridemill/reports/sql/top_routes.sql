WITH routes AS (
    SELECT month_no, service_name, pulocationid, dolocationid, count(*) AS trips
    FROM named JOIN deliveries USING (source_file) WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT month_no, service_name,
       (row_number() OVER busiest_first)::INTEGER AS route_rank,
       pulocationid, dolocationid, a.zone_name AS pickup_zone, b.zone_name AS dropoff_zone, trips
FROM routes LEFT JOIN zones a ON a.locationid = pulocationid LEFT JOIN zones b ON b.locationid = dolocationid
WINDOW busiest_first AS (PARTITION BY month_no, service_name ORDER BY trips DESC, pulocationid, dolocationid)
QUALIFY route_rank <= 10
