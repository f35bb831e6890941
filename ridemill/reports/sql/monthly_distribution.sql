SELECT month_no, month_label AS trip_month, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM trips JOIN deliveries USING (source_file) GROUP BY month_no, month_label
