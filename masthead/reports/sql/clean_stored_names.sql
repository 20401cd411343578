WITH stored_names AS (
    SELECT issn_l, 'title' AS field_name, title AS old_value FROM journals
    UNION ALL
    SELECT issn_l, 'publisher', publisher FROM journals
)
SELECT
    *,
    regexp_replace(trim(trim(old_value, ' '), '"'), '\p{Cc}', '', 'g') AS new_value,
    len(regexp_extract_all(old_value, '\p{Cc}'))::INTEGER AS controls_removed
FROM stored_names
WHERE new_value <> old_value
