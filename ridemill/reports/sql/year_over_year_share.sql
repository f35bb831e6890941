WITH both_years AS (
    SELECT month_no, service_name, 2022 AS year FROM named JOIN deliveries USING (source_file)
    UNION ALL
    SELECT month_no, CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' ELSE 'Others' END, 2023
    FROM later_trips JOIN months ON source_file = printf('tripdata_2023-%02d.parquet', month_no)
),
counts AS (
    SELECT month_no, service_name, count(*) FILTER (year = 2022) AS trips_2022,
           count(*) FILTER (year = 2023) AS trips_2023
    FROM both_years
    WHERE month_no IN (SELECT month_no FROM both_years GROUP BY ALL HAVING count(DISTINCT year) = 2)
    GROUP BY ALL
)
SELECT *, trips_2022 / sum(trips_2022) OVER (PARTITION BY month_no) AS share_2022,
       trips_2023 / sum(trips_2023) OVER (PARTITION BY month_no) AS share_2023,
       (trips_2023 - trips_2022) / nullif(trips_2022, 0) AS growth
FROM counts
