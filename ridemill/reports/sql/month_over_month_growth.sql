WITH counts AS (
    SELECT service_name, month_no, count(named.source_file) AS trips
    FROM services CROSS JOIN deliveries LEFT JOIN named USING (service_name, source_file) GROUP BY ALL
),
running AS (
    SELECT *, (trips - lag(trips) OVER in_order) / nullif(lag(trips) OVER in_order, 0) AS growth,
           (sum(trips) OVER in_order)::BIGINT AS trips_to_date
    FROM counts WINDOW in_order AS (PARTITION BY service_name ORDER BY month_no)
)
SELECT *, trips_to_date / nullif(sum(trips_to_date) OVER (PARTITION BY month_no), 0) AS share_to_date FROM running
