WITH totals AS (
    SELECT month_no, service_name, count(*) AS trips, sum(base_passenger_fare) AS fares,
           sum(tolls + bcf + airport_fee + coalesce(nullif(sales_tax, 'NaN'), 0)
               + coalesce(nullif(congestion_surcharge, 'NaN'), 0)) AS extras,
           sum(tips) AS tips, sum(driver_pay) AS driver_pay, count(*) FILTER (base_passenger_fare < 0) AS refunds
    FROM filled JOIN deliveries USING (source_file) GROUP BY ALL
)
SELECT * EXCLUDE (refunds), fares + extras + tips AS rider_total,
       (fares - driver_pay) / nullif(fares, 0) AS take_rate, refunds
FROM totals
