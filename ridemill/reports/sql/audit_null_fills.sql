WITH measures AS (
    SELECT source_file, trip_miles, trip_time::DOUBLE AS trip_time, base_passenger_fare, tolls, bcf, airport_fee,
           tips, driver_pay
    FROM trips
),
flags AS (SELECT source_file, COLUMNS('_flag$') FROM trips)
SELECT source_file, column_name, count(*) AS trips, count(*) FILTER (value IS NULL OR isnan(value)) AS filled,
       avg(value) FILTER (NOT isnan(value)) AS mean_before, avg(coalesce(nullif(value, 'NaN'), 0)) AS mean_after
FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE source_file))) GROUP BY ALL
UNION ALL
SELECT source_file, column_name, count(*), count(*) FILTER (value IS NULL), NULL, NULL
FROM flags UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE source_file))) GROUP BY ALL
