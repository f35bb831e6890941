SELECT * EXCLUDE (source_file), min(source_file) AS first_file, count(*) AS copies, count(DISTINCT source_file) AS files
FROM trips GROUP BY ALL
