SELECT pickup_date, service_name, count(*) AS trips FROM cleaned_by_delivery GROUP BY ALL
