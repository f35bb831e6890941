SELECT month_no, date_diff('month', pickup_datetime::DATE, make_date(2022, month_no, 1))::INTEGER AS months_late,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY month_no) AS share
FROM trips JOIN deliveries USING (source_file) GROUP BY month_no, months_late
