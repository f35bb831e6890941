WITH pickups AS (
    SELECT pulocationid, pickup_datetime,
           pickup_datetime > lag(pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime)
               + INTERVAL 600 SECONDS AS is_break
    FROM trips WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime) AS spell FROM pickups
)
SELECT pulocationid, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS trips
FROM spells GROUP BY pulocationid, spell HAVING count(*) >= 2
