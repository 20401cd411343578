-- Chains are walked backward from their ends, so ISSNs that are never reached are cycles.
WITH RECURSIVE links AS {{overridden_map}},
ends AS (
    SELECT issn, if(issn_l IS NULL, 'unlinked', 'rooted') AS status
    FROM links
    WHERE issn_l IS NULL OR issn_l = issn
    UNION ALL
    SELECT DISTINCT issn_l, 'dangling' FROM links WHERE issn_l NOT IN (SELECT issn FROM links)
),
reached AS (
    SELECT issn, status, issn AS last_issn, 0 AS hops FROM ends
    UNION ALL
    SELECT links.issn, status, last_issn, hops + 1
    FROM reached JOIN links ON links.issn_l = reached.issn AND links.issn <> reached.issn
)
SELECT
    issn,
    coalesce(status, 'cycle') AS status,
    if(issn_l IS NULL, NULL, last_issn) AS final_issn_l,
    hops
FROM links LEFT JOIN reached USING (issn)
