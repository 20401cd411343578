WITH observed AS (
    SELECT DISTINCT
        issn_l,
        fetched_at,
        response_id,
        regexp_replace(
            trim(trim(document ->> '$.message.publisher', ' '), '"'), '\p{Cc}', '', 'g'
        ) AS publisher
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM metadata_responses)
    WHERE provider = 'crossref'
        AND http_status = 200
        AND json_type(document, '$.message.publisher') = 'VARCHAR'
),
steps AS (
    SELECT *, publisher IS DISTINCT FROM lag(publisher) OVER in_order AS starts
    FROM observed
    WINDOW in_order AS (PARTITION BY issn_l ORDER BY fetched_at, response_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER so_far AS period_no
    FROM steps
    WINDOW so_far AS (PARTITION BY issn_l ORDER BY fetched_at, response_id)
)
SELECT
    issn_l,
    period_no::INTEGER AS period_no,
    publisher,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY issn_l ORDER BY period_no) AS valid_to,
    count(*) AS observations
FROM numbered
GROUP BY issn_l, numbered.period_no, publisher
