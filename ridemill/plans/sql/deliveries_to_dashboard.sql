WITH counted AS (
    SELECT month_no, service_name FROM named JOIN deliveries USING (source_file)
    WHERE source_file IN (SELECT source_file FROM downloads WHERE http_status = 200)
)
SELECT 'provider' AS panel, 0 AS month_no, service_name, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM counted GROUP BY service_name
UNION ALL
SELECT 'month', month_no, 'All', count(*), count(*) / sum(count(*)) OVER () FROM counted GROUP BY month_no
UNION ALL
SELECT 'drilldown', month_no, service_name, count(*), count(*) / sum(count(*)) OVER (PARTITION BY month_no)
FROM counted GROUP BY month_no, service_name
