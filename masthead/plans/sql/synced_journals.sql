-- The journals with their lists set from new_map, which the enclosing statement defines.
WITH lists AS (
    SELECT issn_l, list(issn) AS issns FROM new_map WHERE issn_l IS NOT NULL GROUP BY issn_l
)
SELECT
    issn_l,
    list_sort(coalesce(lists.issns, journals.issns), 'ASC', 'NULLS LAST') AS issns,
    title,
    publisher,
    CASE
        WHEN journals.issn_l IS NULL THEN 'inserted'
        WHEN lists.issn_l IS NULL THEN 'kept'
        ELSE 'updated'
    END AS action
FROM journals FULL JOIN lists USING (issn_l)
