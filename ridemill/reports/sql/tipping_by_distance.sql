SELECT service_name, list_max([edge FOR edge IN [0, 1, 2, 5, 10, 20] IF edge <= trip_miles]) AS from_miles,
       count(*) AS trips, avg((tips > 0)::INTEGER) AS tipped_share, sum(tips) / sum(base_passenger_fare) AS tip_rate
FROM filled
WHERE isfinite(trip_miles) AND isfinite(base_passenger_fare) AND trip_miles > 0 AND base_passenger_fare > 0
GROUP BY ALL
