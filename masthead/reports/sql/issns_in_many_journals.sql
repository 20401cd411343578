SELECT
    issn,
    list(listed.issn_l ORDER BY listed.issn_l) AS issn_ls,
    issn_map.issn_l AS mapped_issn_l,
    coalesce(bool_or(listed.issn_l = issn_map.issn_l), false) AS owner_listed
FROM (SELECT DISTINCT issn_l, unnest(issns) AS issn FROM journals) AS listed
LEFT JOIN issn_map USING (issn)
WHERE issn IS NOT NULL
GROUP BY issn, issn_map.issn_l
HAVING count(*) > 1
