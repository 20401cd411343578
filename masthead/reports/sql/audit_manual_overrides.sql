SELECT
    issn,
    manual_map.issn_l AS manual_issn_l,
    feed.issn_l AS feed_issn_l,
    CASE
        WHEN feed.issn IS NULL THEN 'adds'
        WHEN feed.issn_l IS NOT DISTINCT FROM manual_map.issn_l THEN 'redundant'
        WHEN manual_map.issn_l IS NULL THEN 'unlinks'
        ELSE 'relinks'
    END AS effect,
    (SELECT count(DISTINCT doi) FROM doi_issns WHERE doi_issns.issn = manual_map.issn) AS doi_count
FROM manual_map LEFT JOIN {{newest_feed}} AS feed USING (issn)
