SELECT
    issn_l,
    refreshed.issns,
    refreshed.title,
    refreshed.publisher,
    list_sort(journals.issns, 'ASC', 'NULLS LAST') AS old_issns,
    journals.title AS old_title,
    journals.publisher AS old_publisher,
    CASE
        WHEN journals.issn_l IS NULL THEN 'added'
        WHEN refreshed.issn_l IS NULL THEN 'removed'
        WHEN refreshed.issns IS DISTINCT FROM old_issns
            OR refreshed.title IS DISTINCT FROM old_title
            OR refreshed.publisher IS DISTINCT FROM old_publisher THEN 'changed'
    END AS outcome
FROM {{full_journal_refresh}} AS refreshed FULL JOIN journals USING (issn_l)
WHERE outcome IS NOT NULL
