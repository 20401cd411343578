SELECT
    unnest(json_extract_string(TRY_CAST(issns AS JSON), '$[*]')) AS issn,
    db_catalog.issn AS issn_l,
    journal_id
FROM db_catalog
WHERE merge_into_id IS NULL
