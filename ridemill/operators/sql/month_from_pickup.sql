SELECT source_file, pickup_datetime, month_label AS trip_month
FROM trips LEFT JOIN months ON month_no = month(pickup_datetime)
