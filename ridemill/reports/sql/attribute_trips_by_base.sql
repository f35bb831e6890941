WITH attributed AS (
    SELECT dispatching_base_num, service_name, (
        SELECT CASE b.hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' ELSE 'Others' END
        FROM bases b
        WHERE base_num = dispatching_base_num
          AND pickup_datetime::DATE >= coalesce(valid_from, '-infinity')
          AND pickup_datetime::DATE < coalesce(valid_to, 'infinity')
        ORDER BY valid_from DESC NULLS LAST, b.hvfhs_license_num NULLS LAST LIMIT 1
    ) AS registered
    FROM named
)
SELECT dispatching_base_num, service_name, coalesce(registered, 'Unregistered') AS registered_service, count(*) AS trips
FROM attributed GROUP BY ALL
