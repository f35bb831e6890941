SELECT * FROM trips ORDER BY pickup_datetime, dropoff_datetime, COLUMNS(*) LIMIT 5
