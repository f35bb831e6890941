WITH routed AS (
    SELECT pickup_datetime::DATE AS pickup_date,
           coalesce(pickup_date >= make_date(2022, month_no, 1) - 1, false) AS on_time
    FROM trips JOIN deliveries USING (source_file)
)
SELECT pickup_date, count(*) FILTER (on_time) AS on_time_trips, count(*) FILTER (NOT on_time) AS late_trips
FROM routed GROUP BY ALL
