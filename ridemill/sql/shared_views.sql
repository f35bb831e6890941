-- Views that the SQL definitions of the named queries share. Each definition follows this clause.
WITH
months(month_no, month_label, month_slug) AS (
    VALUES (1, 'January', 'jan'), (2, 'Febuary', 'feb'), (3, 'March', 'mar'), (4, 'April', 'apr'),
           (5, 'May', 'may'), (6, 'June', 'june'), (7, 'July', 'july'), (8, 'August', 'aug'),
           (9, 'September', 'sept'), (10, 'October', 'oct'), (11, 'November', 'nov'), (12, 'December', 'dec')
),
services(service_name) AS (VALUES ('Uber'), ('Lyft'), ('Others')),
days_of_2022 AS (SELECT DATE '2022-01-01' + range::INTEGER AS day FROM range(365)),
deliveries AS (SELECT *, printf('tripdata_2022-%02d.parquet', month_no) AS source_file FROM months),
-- Every trip with its provider.
named AS (
    SELECT *, CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005'
           THEN 'Lyft' ELSE 'Others' END AS service_name
    FROM trips
),
-- The same with missing measures and flags filled.
filled AS (
    SELECT * REPLACE (
        coalesce(nullif(trip_miles, 'NaN'), 0) AS trip_miles,
        coalesce(trip_time, 0) AS trip_time,
        coalesce(nullif(base_passenger_fare, 'NaN'), 0) AS base_passenger_fare,
        coalesce(nullif(tolls, 'NaN'), 0) AS tolls,
        coalesce(nullif(bcf, 'NaN'), 0) AS bcf,
        coalesce(nullif(airport_fee, 'NaN'), 0) AS airport_fee,
        coalesce(nullif(tips, 'NaN'), 0) AS tips,
        coalesce(nullif(driver_pay, 'NaN'), 0) AS driver_pay,
        coalesce(shared_request_flag, 'N') AS shared_request_flag,
        coalesce(shared_match_flag, 'N') AS shared_match_flag,
        coalesce(access_a_ride_flag, 'N') AS access_a_ride_flag,
        coalesce(wav_request_flag, 'N') AS wav_request_flag,
        coalesce(wav_match_flag, 'N') AS wav_match_flag
    )
    FROM named
),
-- Cleaned trips, labelled by the month of the delivery or of the pickup.
cleaned_by_delivery AS (
    SELECT filled.* EXCLUDE (pickup_datetime, dropoff_datetime, service_name),
           pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date,
           service_name, month_label AS trip_month
    FROM filled JOIN deliveries USING (source_file)
),
cleaned_by_pickup AS (
    SELECT filled.* EXCLUDE (pickup_datetime, dropoff_datetime, service_name),
           pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date,
           service_name, month_label AS trip_month
    FROM filled LEFT JOIN months ON month_no = month(pickup_datetime)
),
control_totals AS (
    SELECT trip_month, count(*) AS trips, min(pickup_date) AS first_pickup_date, max(pickup_date) AS last_pickup_date,
           sum(trip_miles) AS trip_miles, sum(trip_time)::BIGINT AS trip_time,
           sum(base_passenger_fare) AS base_passenger_fare, sum(tolls) AS tolls, sum(bcf) AS bcf,
           sum(airport_fee) AS airport_fee, sum(tips) AS tips, sum(driver_pay) AS driver_pay
    FROM cleaned_by_delivery GROUP BY trip_month
),
-- Republished trips with their provider and filled fare.
resent AS (
    SELECT source_file, published_at, coalesce(nullif(base_passenger_fare, 'NaN'), 0) AS base_passenger_fare,
           CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' ELSE 'Others' END AS service_name
    FROM resent_trips
),
-- The lines of .csv files with their fields, which are null if the quoting is broken.
csv_lines AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN
        [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)', 1)] END AS fields
    FROM trip_csv_lines WHERE ends_with(source_file, '.csv')
)
