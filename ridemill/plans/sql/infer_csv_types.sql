WITH headers AS (
    SELECT source_file, line_text, len(fields) AS width,
           generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS column_name
    FROM csv_lines WHERE line_no = 1
),
cells AS (
    SELECT h.source_file, column_no, column_name, nullif(line.fields[column_no], '') AS value
    FROM headers h LEFT JOIN csv_lines line
        ON line.source_file = h.source_file AND line.line_no > 1 AND len(line.fields) = width
            AND line.line_text <> h.line_text
)
SELECT source_file, column_no, column_name, count(value) AS filled_values, CASE
    WHEN count(value) = 0 THEN 'empty'
    WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
    WHEN bool_and(length(value) = 19 AND try_cast(value AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM value)
        THEN 'timestamp'
    ELSE 'string' END AS inferred_type
FROM cells GROUP BY source_file, column_no, column_name
