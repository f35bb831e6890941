SELECT source_file, service_name, published_at, count(*) AS trips, sum(base_passenger_fare) AS fares
FROM resent r WHERE published_at = (SELECT max(published_at) FROM resent WHERE source_file = r.source_file) GROUP BY ALL
