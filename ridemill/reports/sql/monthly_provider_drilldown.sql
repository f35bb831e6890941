SELECT month_no, month_label AS trip_month, service_name, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY month_no) AS share_of_month
FROM named JOIN deliveries USING (source_file) GROUP BY month_no, month_label, service_name
QUALIFY service_name IN ('Uber', 'Lyft')
