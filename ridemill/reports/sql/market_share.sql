SELECT service_name, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM named JOIN deliveries USING (source_file) GROUP BY service_name
