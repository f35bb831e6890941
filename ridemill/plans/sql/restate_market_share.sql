WITH published AS (
    SELECT source_file, published_at, service_name FROM resent SEMI JOIN deliveries USING (source_file)
    UNION ALL
    SELECT source_file, '-infinity'::TIMESTAMP, service_name FROM named SEMI JOIN deliveries USING (source_file)
),
versions AS (
    SELECT as_of, (row_number() OVER (ORDER BY as_of) - 1)::INTEGER AS version_no
    FROM (SELECT published_at AS as_of FROM published UNION SELECT '-infinity'::TIMESTAMP)
),
in_force AS (
    SELECT version_no, service_name, source_file FROM versions JOIN published ON published_at <= as_of
    QUALIFY published_at = max(published_at) OVER (PARTITION BY version_no, source_file)
),
counts AS (
    SELECT version_no, nullif(as_of, '-infinity') AS as_of, service_name, count(source_file) AS trips
    FROM versions CROSS JOIN services LEFT JOIN in_force USING (version_no, service_name) GROUP BY ALL
)
SELECT *, trips / nullif(sum(trips) OVER (PARTITION BY version_no), 0) AS share,
       trips - lag(trips) OVER (PARTITION BY service_name ORDER BY version_no) AS trips_change
FROM counts
