SELECT hvfhs_license_num, service_name,
       translate(trim(hvfhs_license_num, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy_code,
       CASE tidy_code WHEN 'HV0003' THEN 'Uber' WHEN 'HV0005' THEN 'Lyft' END AS mapped_name,
       count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM named GROUP BY hvfhs_license_num, service_name
