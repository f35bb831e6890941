WITH fares AS (
    SELECT service_name, month_no, base_passenger_fare AS fare
    FROM named JOIN deliveries USING (source_file) WHERE isfinite(base_passenger_fare)
),
paired AS (SELECT *, 1 AS is_new FROM fares UNION ALL SELECT service_name, month_no + 1, fare, 0 FROM fares),
fractions AS (
    SELECT service_name, month_no,
           (sum(is_new) OVER whole)::BIGINT AS trips, (sum(1 - is_new) OVER whole)::BIGINT AS previous_trips,
           sum(is_new) OVER up_to AS new_below, sum(1 - is_new) OVER up_to AS old_below
    FROM paired
    WINDOW whole AS (PARTITION BY service_name, month_no), up_to AS (PARTITION BY service_name, month_no ORDER BY fare)
)
SELECT service_name, month_no, trips, previous_trips,
       max(abs(new_below / trips - old_below / previous_trips)) AS distance
FROM fractions WHERE trips > 0 AND previous_trips > 0 GROUP BY ALL
