WITH rides AS (
    SELECT source_file, service_name, 'shared' AS ride_type, shared_request_flag = 'Y' AS asked,
           shared_match_flag = 'Y' AS given
    FROM filled
    UNION ALL
    SELECT source_file, service_name, 'wav', wav_request_flag = 'Y', wav_match_flag = 'Y' FROM filled
)
SELECT month_no, service_name, ride_type, count(*) AS trips, count(*) FILTER (asked) AS requested,
       count(*) FILTER (asked AND given) AS fulfilled, count(*) FILTER (given AND NOT asked) AS unrequested,
       fulfilled / nullif(requested, 0) AS fulfilment_rate
FROM rides JOIN deliveries USING (source_file) GROUP BY month_no, service_name, ride_type
