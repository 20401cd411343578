-- Every journal's next title and publisher, with their sources.
WITH manual AS (
    SELECT issn_l, max(title) AS title, max(publisher) AS publisher
    FROM manual_props
    GROUP BY issn_l
)
SELECT
    issn_l,
    coalesce(
        manual.title,
        regexp_replace(trim(coalesce(crossref.title, registry.title), '"'), '\p{Cc}', '', 'g')
    ) AS title,
    coalesce(
        manual.publisher, regexp_replace(trim(crossref.publisher, '"'), '\p{Cc}', '', 'g')
    ) AS publisher,
    CASE
        WHEN manual.title IS NOT NULL THEN 'manual'
        WHEN crossref.title IS NOT NULL THEN 'crossref'
        WHEN registry.title IS NOT NULL THEN 'registry'
        ELSE 'none'
    END AS title_from,
    CASE
        WHEN manual.publisher IS NOT NULL THEN 'manual'
        WHEN crossref.publisher IS NOT NULL THEN 'crossref'
        ELSE 'none'
    END AS publisher_from
FROM {{extract_crossref_info}} AS crossref
LEFT JOIN {{extract_registry_titles}} AS registry USING (issn_l)
LEFT JOIN manual USING (issn_l)
