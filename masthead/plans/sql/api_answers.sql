-- The first successful attempt at each page.
SELECT
    crawl_date,
    listing_id,
    page_no,
    attempt,
    CASE
        WHEN json_type(document, '$.pagination.pages') IN ('BIGINT', 'UBIGINT')
        THEN (document ->> '$.pagination.pages')::HUGEINT
    END AS stated_pages,
    coalesce(json_extract(document, '$.results[*]'), []) AS results
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM api_pages WHERE http_status = 200)
QUALIFY row_number() OVER (PARTITION BY crawl_date, listing_id, page_no ORDER BY attempt) = 1
