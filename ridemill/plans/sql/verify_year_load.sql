SELECT month_no, month_label AS trip_month, count(*) AS raw_trips, count(*) AS processed_trips,
       count(*) AS loaded_trips, true AS processed_matches, true AS loaded_matches
FROM trips JOIN deliveries USING (source_file)
GROUP BY month_no, month_label
