WITH rebuilt AS (
    SELECT issn, max(issn_l) AS issn_l, max(catalog_id) AS catalog_id
    FROM (SELECT unnest(issns) AS issn, issn_l, catalog_id FROM {{retrieve_api_catalog}})
    WHERE issn IS NOT NULL
    GROUP BY issn
    UNION ALL
    SELECT issn, issn_l, catalog_id
    FROM api_catalog_map
    WHERE EXISTS (
        FROM {{audit_api_crawls}}
        WHERE NOT complete AND crawl_date = (SELECT max(crawl_date) FROM api_pages)
    )
)
SELECT
    issn,
    rebuilt.issn_l,
    rebuilt.catalog_id,
    previous.issn_l AS old_issn_l,
    previous.catalog_id AS old_catalog_id,
    CASE
        WHEN previous.issn IS NULL THEN 'added'
        WHEN rebuilt.issn IS NULL THEN 'removed'
        WHEN rebuilt.issn_l IS NOT DISTINCT FROM previous.issn_l
            AND rebuilt.catalog_id IS NOT DISTINCT FROM previous.catalog_id THEN 'same'
        ELSE 'changed'
    END AS outcome
FROM rebuilt FULL JOIN api_catalog_map AS previous USING (issn)
