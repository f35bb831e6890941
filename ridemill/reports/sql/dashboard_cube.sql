SELECT grouping(service_name, month_no, borough)::INTEGER AS rollup_level, service_name, month_no, borough,
       count(*) AS trips, sum(base_passenger_fare) AS fares
FROM filled JOIN deliveries USING (source_file) LEFT JOIN zones ON locationid = pulocationid
GROUP BY CUBE (service_name, month_no, borough) HAVING count(*) > 0
