WITH used AS (
    SELECT issn_l, list(issn) AS issns
    FROM (SELECT DISTINCT issn, issn_l FROM doi_issns WHERE issn_l IS NOT NULL)
    GROUP BY issn_l
),
mapped AS (SELECT issn_l, list(issn) AS issns FROM issn_map GROUP BY issn_l)
SELECT
    issn_l,
    list_sort(coalesce(mapped.issns, used.issns, journals.issns), 'ASC', 'NULLS LAST') AS issns,
    title,
    publisher,
    CASE
        WHEN mapped.issns IS NOT NULL THEN 'map'
        WHEN used.issns IS NOT NULL THEN 'used'
        ELSE 'stored'
    END AS list_from,
    journals.issn_l IS NULL AS created
FROM journals FULL JOIN used USING (issn_l) LEFT JOIN mapped USING (issn_l)
