SELECT issn, issn_map.issn_l, count(DISTINCT doi) AS doi_count
FROM doi_issns LEFT JOIN issn_map USING (issn)
WHERE issn IS NOT NULL
GROUP BY issn, issn_map.issn_l
