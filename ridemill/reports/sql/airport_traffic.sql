WITH ends AS (
    SELECT pulocationid AS locationid, 'pickup' AS direction, service_name, airport_fee FROM filled
    UNION ALL
    SELECT dolocationid, 'dropoff', service_name, airport_fee FROM filled
)
SELECT locationid, direction, service_name, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY locationid, direction) AS share,
       sum(airport_fee) AS fees, count(*) FILTER (airport_fee = 0) AS trips_without_fee
FROM ends JOIN zones USING (locationid) WHERE service_zone = 'Airports' GROUP BY locationid, direction, service_name
