WITH newest AS (SELECT max(crawl_date) FROM api_pages),
records AS (
    SELECT *, generate_subscripts(results, 1) AS record_no, unnest(results) AS record
    FROM {{api_pages_read}}
    WHERE crawl_date = (FROM newest)
)
SELECT
    listing_id,
    page_no,
    record_no::INTEGER AS record_no,
    record ->> '$.id' AS catalog_id,
    record ->> '$.issn_l' AS issn_l,
    CASE
        WHEN json_type(record, '$.issns') = 'ARRAY' THEN json_extract_string(record, '$.issns[*]')
    END AS issns
FROM records
WHERE (SELECT bool_and(complete) FROM {{audit_api_crawls}} WHERE crawl_date = (FROM newest))
