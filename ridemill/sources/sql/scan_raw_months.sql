SELECT month_no, month_slug, trips.* EXCLUDE (source_file) FROM trips JOIN deliveries USING (source_file)
