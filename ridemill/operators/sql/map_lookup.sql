SELECT hvfhs_license_num, pickup_datetime, nullif(service_name, 'Others') AS provider, month_label AS trip_month
FROM named LEFT JOIN months ON month_no = month(pickup_datetime)
