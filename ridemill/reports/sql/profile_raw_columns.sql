WITH kinds AS (SELECT column_name, column_type FROM (DESCRIBE trips) WHERE column_name <> 'source_file'),
texts AS (
    SELECT column_name, value, true AS is_cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trips) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT column_name, is_cell, value, CASE WHEN column_type = 'VARCHAR' THEN value END AS text,
           CASE WHEN column_type IN ('BIGINT', 'DOUBLE') THEN value::DOUBLE END AS number
    FROM kinds LEFT JOIN texts USING (column_name)
)
SELECT column_name, count(*) FILTER (is_cell AND value IS NULL) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       count(DISTINCT CASE WHEN isnan(number) THEN NULL WHEN number = 0 THEN '0' ELSE value END) AS distinct_values,
       min(nullif(number, 'NaN')) AS min_number, max(nullif(number, 'NaN')) AS max_number,
       max(length(text))::INTEGER AS max_length
FROM cells GROUP BY ALL
