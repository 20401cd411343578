SELECT
    issn_l,
    title_from,
    publisher_from,
    CASE
        WHEN journals.title IS NOT DISTINCT FROM resolved.title THEN 'same'
        WHEN journals.title IS NULL THEN 'filled'
        WHEN resolved.title IS NULL THEN 'erased'
        ELSE 'changed'
    END AS title_change,
    CASE
        WHEN journals.publisher IS NOT DISTINCT FROM resolved.publisher THEN 'same'
        WHEN journals.publisher IS NULL THEN 'filled'
        WHEN resolved.publisher IS NULL THEN 'erased'
        ELSE 'changed'
    END AS publisher_change
FROM journals JOIN {{resolved_names}} AS resolved USING (issn_l)
