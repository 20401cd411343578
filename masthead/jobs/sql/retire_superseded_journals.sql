WITH links AS {{overridden_map}},
retired AS (
    SELECT links.issn AS former_issn_l, links.issn_l
    FROM links
    WHERE links.issn IN (SELECT issn_l FROM journals)
        AND links.issn_l IN (SELECT issn_l FROM journals)
        AND NOT EXISTS (FROM links AS inbound WHERE inbound.issn_l = links.issn)
),
predecessors AS (SELECT issn_l, list_sort(list(former_issn_l)) AS former FROM retired GROUP BY issn_l)
SELECT
    issn_l,
    list_sort(issns, 'ASC', 'NULLS LAST') AS issns,
    title,
    publisher,
    coalesce(former, []) AS former_issn_ls
FROM journals LEFT JOIN predecessors USING (issn_l)
WHERE issn_l NOT IN (SELECT former_issn_l FROM retired)
