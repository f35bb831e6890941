WITH verdicts AS (
    SELECT source_file, CASE
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
        WHEN dropoff_datetime < pickup_datetime THEN 'time_order'
        WHEN NOT EXISTS (FROM zones WHERE locationid = pulocationid)
          OR NOT EXISTS (FROM zones WHERE locationid = dolocationid) THEN 'unknown_zone'
        WHEN least(trip_miles, trip_time, base_passenger_fare, tolls, bcf, airport_fee, tips, driver_pay) < 0
            THEN 'negative_measure'
        ELSE 'ok' END AS verdict
    FROM filled
)
SELECT source_file, verdict, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM verdicts GROUP BY source_file, verdict
