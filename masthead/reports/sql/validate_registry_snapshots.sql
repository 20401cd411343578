WITH counts AS (
    SELECT
        feed_date,
        count(DISTINCT file_name) AS file_count,
        count(*) AS line_count,
        count(*) FILTER (status = 'malformed') AS malformed_lines,
        count(*) FILTER (status = 'null_key') AS null_keys,
        count(DISTINCT issn) FILTER (status = 'repeated_key') AS repeated_keys
    FROM registry_lines LEFT JOIN {{registry_data_lines}} USING (file_name, line_no, feed_date)
    GROUP BY feed_date
)
SELECT
    *,
    CASE
        WHEN line_count * 2 < (SELECT count(*) FROM issn_map) THEN 'short'
        WHEN malformed_lines > 0 THEN 'malformed'
        WHEN null_keys > 0 OR repeated_keys > 0 THEN 'bad_keys'
        ELSE 'accepted'
    END AS verdict
FROM counts
