SELECT * FROM (SELECT * FROM resent_trips UNION ALL BY NAME SELECT * FROM trips)
QUALIFY rank() OVER (
    PARTITION BY source_file, dispatching_base_num, pickup_datetime, pulocationid, dolocationid
    ORDER BY published_at DESC NULLS LAST
) = 1
