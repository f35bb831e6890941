SELECT coalesce(strftime(pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month,
       count(*) FILTER (source_file <> 'tripdata_2022-12.parquet') AS rows_before,
       count(*) FILTER (source_file = 'tripdata_2022-12.parquet') AS rows_added,
       count(*) AS rows_after, sum(base_passenger_fare) AS fares
FROM filled GROUP BY ALL
