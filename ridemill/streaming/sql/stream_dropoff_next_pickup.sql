WITH rides AS (SELECT * FROM named WHERE dropoff_datetime > pickup_datetime),
gaps AS (
    SELECT d.dolocationid, d.service_name, (epoch_us(p.pickup_datetime) - epoch_us(d.dropoff_datetime)) / 1e6 AS gap
    FROM rides d ASOF LEFT JOIN rides p
        ON p.pulocationid = d.dolocationid AND p.service_name = d.service_name
            AND p.pickup_datetime >= d.dropoff_datetime
    WHERE d.dolocationid IS NOT NULL
)
SELECT dolocationid, service_name, count(*) AS dropoffs, count(*) FILTER (gap <= 900) AS followed,
       avg(gap) FILTER (gap <= 900) AS mean_gap_seconds
FROM gaps GROUP BY ALL
