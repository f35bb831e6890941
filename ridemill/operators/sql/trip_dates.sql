SELECT source_file, pickup_datetime, dropoff_datetime,
       pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date
FROM trips
