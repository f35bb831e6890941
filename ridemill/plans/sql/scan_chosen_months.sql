SELECT month_slug, dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       trip_miles, base_passenger_fare
FROM trips JOIN deliveries USING (source_file)
WHERE month_no IN (6, 9) AND hvfhs_license_num = 'HV0005'
