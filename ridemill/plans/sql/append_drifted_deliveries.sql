WITH both_years AS (
    SELECT source_file, service_name, trip_time, tips, airport_fee, on_scene_datetime, NULL::DOUBLE AS zone_surcharge
    FROM filled
    UNION ALL
    SELECT source_file,
           CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' ELSE 'Others' END,
           coalesce(trip_time, 0),
           CASE WHEN regexp_full_match(tips, '-?[0-9]+(\.[0-9]+)?') THEN tips::DOUBLE ELSE 0 END,
           coalesce(airport_fee, 0), NULL, nullif(zone_surcharge, 'NaN')
    FROM later_trips
)
SELECT source_file, service_name, count(*) AS trips, sum(trip_time)::BIGINT AS trip_time, sum(tips) AS tips,
       sum(airport_fee) AS airport_fee, count(on_scene_datetime) AS on_scene_known,
       sum(zone_surcharge) AS zone_surcharge
FROM both_years GROUP BY ALL
