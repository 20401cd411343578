WITH opinions AS (
    SELECT
        issn,
        registry.issn_l AS registry_issn_l,
        db_catalog_map.issn_l AS db_issn_l,
        api_catalog_map.issn_l AS api_issn_l,
        [registry_issn_l, db_issn_l, api_issn_l] AS votes,
        CASE
            WHEN list_count(votes) = 0 THEN 'none'
            WHEN list_count(votes) = 1 THEN 'single'
            WHEN list_unique(votes) = 1 THEN 'agree'
            WHEN list_unique(votes) < list_count(votes) THEN 'majority'
            ELSE 'conflict'
        END AS verdict
    FROM {{overridden_map}} AS registry
    FULL JOIN db_catalog_map USING (issn)
    FULL JOIN api_catalog_map USING (issn)
)
SELECT * EXCLUDE (votes), if(verdict = 'conflict', NULL, list_mode(votes)) AS agreed_issn_l
FROM opinions
