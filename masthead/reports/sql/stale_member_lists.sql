WITH sets AS (
    SELECT
        issn_l,
        list_sort(list_distinct(coalesce(issns, []))) AS listed,
        coalesce(members, []) AS mapped
    FROM journals
    LEFT JOIN (
        SELECT issn_l, list(issn ORDER BY issn) AS members FROM issn_map GROUP BY issn_l
    ) USING (issn_l)
)
SELECT
    issn_l,
    list_filter(mapped, lambda issn: NOT list_contains(listed, issn)) AS missing_issns,
    list_filter(listed, lambda issn: NOT list_contains(mapped, issn)) AS extra_issns,
    len(mapped) = 0 AS orphaned
FROM sets
WHERE listed <> mapped
