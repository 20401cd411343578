SELECT
    issn,
    CASE
        WHEN issn_map.issn IS NULL THEN 'insert'
        WHEN feed.issn IS NULL THEN 'unlisted'
        ELSE 'update'
    END AS action,
    issn_map.issn_l AS stored_issn_l,
    feed.issn_l AS feed_issn_l,
    issn IN (SELECT issn FROM manual_map) AS overridden
FROM issn_map FULL JOIN {{newest_feed}} AS feed USING (issn)
WHERE issn_map.issn IS NULL OR feed.issn IS NULL OR issn_map.issn_l IS DISTINCT FROM feed.issn_l
