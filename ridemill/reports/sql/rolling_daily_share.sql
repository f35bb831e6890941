WITH daily AS (
    SELECT day AS pickup_date, s.service_name, count(source_file) AS trips
    FROM days_of_2022 CROSS JOIN services s
    LEFT JOIN named ON pickup_datetime::DATE = day AND named.service_name = s.service_name GROUP BY ALL
),
weekly AS (
    SELECT *, (sum(trips) OVER last_week)::BIGINT AS trips_7d
    FROM daily WINDOW last_week AS (PARTITION BY service_name ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT *, trips_7d / nullif(sum(trips_7d) OVER (PARTITION BY pickup_date), 0) AS share_7d FROM weekly
