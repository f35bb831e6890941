SELECT DISTINCT dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM trips
