SELECT service_name, trip_month, count(*) AS trips FROM cleaned_by_pickup JOIN deliveries USING (source_file)
GROUP BY ALL
