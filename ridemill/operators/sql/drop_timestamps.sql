SELECT * EXCLUDE (pickup_datetime, dropoff_datetime) FROM trips
