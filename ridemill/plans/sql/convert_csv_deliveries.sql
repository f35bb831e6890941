WITH wanted(name, kind) AS (
    VALUES ('pickup_datetime', 'timestamp'), ('dropoff_datetime', 'timestamp'), ('trip_time', 'bigint'),
           ('trip_miles', 'double'), ('base_passenger_fare', 'double'), ('tolls', 'double'), ('bcf', 'double'),
           ('airport_fee', 'double'), ('tips', 'double'), ('driver_pay', 'double'),
           ('hvfhs_license_num', 'text'), ('shared_request_flag', 'text'), ('shared_match_flag', 'text'),
           ('access_a_ride_flag', 'text'), ('wav_request_flag', 'text'), ('wav_match_flag', 'text'), ('remark', 'text')
),
cells AS (
    SELECT source_file, line.line_no, name, kind, nullif(line.fields[list_position(header.fields, name)], '') AS value
    FROM csv_lines line JOIN csv_lines header USING (source_file) CROSS JOIN wanted
    WHERE header.line_no = 1 AND line.line_no > 1 AND len(line.fields) = len(header.fields)
),
accepted AS (
    SELECT source_file, map(list(name ORDER BY name), list(value ORDER BY name)) AS v FROM cells
    GROUP BY source_file, line_no
    HAVING bool_and(value IS NULL OR CASE kind
        WHEN 'bigint' THEN regexp_full_match(value, '-?[0-9]{1,18}')
        WHEN 'double' THEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
        WHEN 'timestamp' THEN length(value) = 19 AND try_cast(value AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM value
        ELSE true END)
)
SELECT source_file, v['hvfhs_license_num'] AS hvfhs_license_num,
       v['pickup_datetime']::TIMESTAMP AS pickup_datetime, v['dropoff_datetime']::TIMESTAMP AS dropoff_datetime,
       v['trip_miles']::DOUBLE AS trip_miles, v['trip_time']::BIGINT AS trip_time,
       v['base_passenger_fare']::DOUBLE AS base_passenger_fare, v['tolls']::DOUBLE AS tolls, v['bcf']::DOUBLE AS bcf,
       v['airport_fee']::DOUBLE AS airport_fee, v['tips']::DOUBLE AS tips, v['driver_pay']::DOUBLE AS driver_pay,
       v['shared_request_flag'] AS shared_request_flag, v['shared_match_flag'] AS shared_match_flag,
       v['access_a_ride_flag'] AS access_a_ride_flag, v['wav_request_flag'] AS wav_request_flag,
       v['wav_match_flag'] AS wav_match_flag, v['remark'] AS remark
FROM accepted
