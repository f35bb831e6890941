SELECT coalesce(a.borough, 'Unknown') AS from_borough, coalesce(b.borough, 'Unknown') AS to_borough, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY from_borough) AS share_of_origin,
       avg(trip_miles) FILTER (isfinite(trip_miles) AND trip_miles > 0) AS mean_miles
FROM trips LEFT JOIN zones a ON a.locationid = pulocationid LEFT JOIN zones b ON b.locationid = dolocationid
GROUP BY from_borough, to_borough
