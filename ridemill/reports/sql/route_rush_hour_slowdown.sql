WITH speeds AS (
    SELECT pulocationid, dolocationid,
           isodow(pickup_datetime) <= 5
               AND (hour(pickup_datetime) BETWEEN 7 AND 9 OR hour(pickup_datetime) BETWEEN 16 AND 18) AS in_rush,
           count(*) AS trips, 3600 * sum(trip_miles) / sum(trip_time) AS mph
    FROM trips WHERE trip_miles > 0 AND trip_miles <= 100 AND trip_time BETWEEN 1 AND 14400
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT pulocationid, dolocationid, rush.trips AS rush_trips, other.trips AS other_trips,
       rush.mph AS rush_mph, other.mph AS other_mph, rush.mph / other.mph AS speed_ratio
FROM speeds rush JOIN speeds other USING (pulocationid, dolocationid) WHERE rush.in_rush AND NOT other.in_rush
