WITH effort AS (
    SELECT
        crawl_date,
        listing_id,
        count(*) AS requests,
        count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_requests
    FROM api_pages
    GROUP BY crawl_date, listing_id
)
SELECT
    effort.*,
    count(page_no) AS pages_read,
    coalesce(sum(len(results)), 0)::BIGINT AS records,
    coalesce(bool_or(page_no >= stated_pages), false) AS complete,
    count(DISTINCT stated_pages) > 1 AS count_changed
FROM effort LEFT JOIN {{api_pages_read}} USING (crawl_date, listing_id)
GROUP BY ALL
