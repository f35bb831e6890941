WITH counts AS (
    SELECT locationid, zone_name, count(*) FILTER (service_name = 'Uber') AS uber_trips,
           count(*) FILTER (service_name = 'Lyft') AS lyft_trips,
           count(*) FILTER (service_name = 'Others') AS other_trips,
           nullif(count(service_name), 0) AS total
    FROM zones LEFT JOIN named ON pulocationid = locationid GROUP BY ALL
)
SELECT * EXCLUDE (total),
       CASE WHEN total IS NULL THEN NULL
            WHEN uber_trips >= lyft_trips AND uber_trips >= other_trips THEN 'Uber'
            WHEN lyft_trips >= other_trips THEN 'Lyft' ELSE 'Others' END AS leader,
       (uber_trips / total) ^ 2 + (lyft_trips / total) ^ 2 + (other_trips / total) ^ 2 AS concentration
FROM counts
