WITH fetched AS (
    FROM {{store_metadata_responses}}
    WHERE crossref_response_id IS NOT NULL OR registry_response_id IS NOT NULL
)
SELECT
    issn_l,
    title,
    publisher,
    coalesce(contains(lower(publisher), 'crossref test'), false) AS is_test
FROM (WITH journals AS (FROM fetched) FROM {{resolved_names}})
