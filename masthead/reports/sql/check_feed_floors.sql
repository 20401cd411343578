WITH sizes AS (
    SELECT 'registry' AS feed, count(*) AS measured, 2000000::BIGINT AS required
    FROM registry_lines
    WHERE feed_date = (SELECT max(feed_date) FROM registry_lines)
    UNION ALL
    SELECT 'db_catalog', count(*), 150000 FROM {{dump_db_catalog_claims}}
    UNION ALL
    SELECT 'api_catalog', coalesce(sum(len(results)), 0)::BIGINT, 90000
    FROM {{api_answers}}
    WHERE crawl_date = (SELECT max(crawl_date) FROM api_pages)
)
SELECT *, measured >= required AS passes FROM sizes
