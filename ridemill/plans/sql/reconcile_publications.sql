WITH publications AS (
    SELECT source_file, published_at,
           lag(published_at) OVER (PARTITION BY source_file ORDER BY published_at) AS previous_at
    FROM (SELECT DISTINCT source_file, published_at FROM resent_trips)
),
old_rows AS (
    SELECT p.source_file, p.published_at, r.* EXCLUDE (source_file, published_at)
    FROM publications p JOIN (SELECT * FROM resent_trips UNION ALL BY NAME SELECT * FROM trips) r
        ON r.source_file = p.source_file AND r.published_at IS NOT DISTINCT FROM p.previous_at
),
marked AS (
    SELECT 'before' AS mark, * FROM old_rows
    UNION ALL SELECT 'after', * FROM resent_trips
    UNION ALL SELECT 'unchanged', * FROM (FROM old_rows INTERSECT ALL FROM resent_trips)
    UNION ALL SELECT 'removed', * FROM (FROM old_rows EXCEPT ALL FROM resent_trips)
    UNION ALL SELECT 'added', * FROM (FROM resent_trips EXCEPT ALL FROM old_rows)
)
SELECT source_file, published_at,
       count(*) FILTER (mark = 'before') AS rows_before, count(*) FILTER (mark = 'after') AS rows_after,
       count(*) FILTER (mark = 'unchanged') AS unchanged, count(*) FILTER (mark = 'removed') AS removed,
       count(*) FILTER (mark = 'added') AS added,
       coalesce(sum(nullif(base_passenger_fare, 'NaN')) FILTER (mark = 'before'), 0) AS fares_before,
       coalesce(sum(nullif(base_passenger_fare, 'NaN')) FILTER (mark = 'after'), 0) AS fares_after
FROM marked GROUP BY ALL
