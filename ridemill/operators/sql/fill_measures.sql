SELECT source_file, trip_miles, trip_time, base_passenger_fare, tolls, bcf, airport_fee, tips, driver_pay FROM filled
