SELECT source_file, pickup_datetime, month_label AS trip_month FROM trips JOIN deliveries USING (source_file)
