SELECT
    issn_l,
    list(issn ORDER BY issn) AS issns,
    count(*) AS issn_count,
    bool_or(issn = issn_l) AS lists_itself
FROM issn_map
WHERE issn_l IS NOT NULL
GROUP BY issn_l
