WITH RECURSIVE reports AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT dispatching_base_num, pulocationid, dolocationid, pickup_datetime, dropoff_datetime, count(*) AS copies
        FROM trips GROUP BY ALL
    ) WHERE COLUMNS(*) IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM reports a JOIN reports b USING (dispatching_base_num, pulocationid, dolocationid)
    WHERE abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 60e6
      AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 60e6
),
reached(id, other) AS (
    SELECT id, id FROM reports UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT dispatching_base_num, pulocationid, dolocationid, min(pickup_datetime) AS first_pickup,
       first(dropoff_datetime ORDER BY pickup_datetime, dropoff_datetime) AS first_dropoff,
       max(pickup_datetime) AS last_pickup, sum(copies)::BIGINT AS reports
FROM reports JOIN (SELECT id, min(other) AS component FROM reached GROUP BY id) USING (id)
GROUP BY dispatching_base_num, pulocationid, dolocationid, component HAVING sum(copies) >= 2
