-- The pages that reading each listing from page 1 reaches.
WITH RECURSIVE good AS (
    SELECT * FROM {{api_answers}} WHERE attempt <= 6 AND stated_pages IS NOT NULL
),
reading AS (
    SELECT * FROM good WHERE page_no = 1
    UNION ALL
    SELECT good.*
    FROM reading
    JOIN good
        ON good.crawl_date = reading.crawl_date
        AND good.listing_id = reading.listing_id
        AND good.page_no = reading.page_no + 1
    WHERE reading.page_no < reading.stated_pages
)
SELECT * FROM reading
