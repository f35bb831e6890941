WITH months_landed AS (
    SELECT *, source_file IN (SELECT source_file FROM downloads WHERE http_status = 200) AS landed FROM deliveries
)
SELECT month_no, source_file, '2022/raw/' || month_slug AS raw_folder, landed,
       (SELECT count(*) FROM trips WHERE trips.source_file = m.source_file AND landed) AS rows_landed
FROM months_landed m
