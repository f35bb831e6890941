SELECT count(*) AS trips FROM trips JOIN deliveries USING (source_file)
