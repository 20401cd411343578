-- Every data line of the registry, parsed, with its status.
WITH matched AS (
    SELECT
        *,
        regexp_full_match(
            line_text, '("(?:[^"]|"")*"|[^"\t]*)\t("(?:[^"]|"")*"|[^"\t]*)'
        ) AS is_pair,
        regexp_extract(
            line_text, '^("(?:[^"]|"")*"|[^"\t]*)\t("(?:[^"]|"")*"|[^"\t]*)$', ['issn', 'issn_l']
        ) AS raw
    FROM registry_lines
    WHERE line_no <> 1
),
parsed AS (
    SELECT
        *,
        list_transform([raw.issn, raw.issn_l], lambda field: CASE
            WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
            ELSE nullif(field, '')
        END) AS fields
    FROM matched
)
SELECT
    file_name,
    line_no,
    feed_date,
    fields[1] AS issn,
    fields[2] AS issn_l,
    CASE
        WHEN NOT is_pair THEN 'malformed'
        WHEN fields[1] IS NULL THEN 'null_key'
        WHEN count(*) OVER (PARTITION BY feed_date, fields[1]) > 1 THEN 'repeated_key'
        ELSE 'ok'
    END AS status
FROM parsed
