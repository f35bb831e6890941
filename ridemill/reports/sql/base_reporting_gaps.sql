WITH silent AS (
    SELECT base_num, day, day - (row_number() OVER (PARTITION BY base_num ORDER BY day))::INTEGER AS run
    FROM (SELECT DISTINCT base_num FROM bases) CROSS JOIN days_of_2022
    WHERE NOT EXISTS (FROM trips WHERE dispatching_base_num = base_num AND pickup_datetime::DATE = day)
)
SELECT base_num, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS silent_days
FROM silent GROUP BY base_num, run HAVING count(*) >= 2
