-- The members and totals of build_trip_star_schema. The values of member_key are open, so it is left out.
WITH facts AS (
    SELECT load_no, pickup_datetime::DATE::VARCHAR AS pickup_date, dropoff_datetime::DATE::VARCHAR AS dropoff_date,
           pulocationid::VARCHAR AS pickup_zone, dolocationid::VARCHAR AS dropoff_zone, dispatching_base_num AS base,
           hvfhs_license_num AS licence, coalesce(nullif(base_passenger_fare, 'NaN'), 0) AS fare
    FROM (SELECT 1 AS load_no, * FROM trips UNION ALL BY NAME SELECT 2 AS load_no, * FROM later_trips)
),
mentions(dimension, member, load_no, trips, fare) AS (
    SELECT 'date', pickup_date, load_no, 1, fare FROM facts
    UNION ALL SELECT 'date', dropoff_date, load_no, 0, 0 FROM facts
    UNION ALL SELECT 'zone', pickup_zone, load_no, 1, fare FROM facts
    UNION ALL SELECT 'zone', dropoff_zone, load_no, 0, 0 FROM facts
    UNION ALL SELECT 'zone', locationid::VARCHAR, 1, 0, 0 FROM zones
    UNION ALL SELECT 'base', base, load_no, 1, fare FROM facts
    UNION ALL SELECT 'base', base_num, 1, 0, 0 FROM bases
    UNION ALL SELECT 'licence', licence, load_no, 1, fare FROM facts
    UNION ALL SELECT unnest(['date', 'zone', 'base', 'licence']), NULL, 1, 0, 0
)
SELECT dimension, member, min(load_no) AS first_load, sum(trips)::BIGINT AS trips, sum(fare) AS fares
FROM mentions GROUP BY ALL
