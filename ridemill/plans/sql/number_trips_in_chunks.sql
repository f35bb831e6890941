SELECT row_number() OVER in_order AS trip_no, ((row_number() OVER in_order - 1) // 1000000 + 1)::INTEGER AS chunk_no,
       pickup_datetime, dropoff_datetime, pulocationid, dolocationid, hvfhs_license_num, source_file
FROM trips
WINDOW in_order AS (ORDER BY pickup_datetime, dropoff_datetime, pulocationid, dolocationid, hvfhs_license_num,
    source_file)
