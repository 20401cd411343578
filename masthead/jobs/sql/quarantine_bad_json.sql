WITH cells AS (
    SELECT 'journal_crossref' AS place, issn_l AS row_key, api_raw_crossref AS raw FROM journals
    UNION
    SELECT 'journal_registry', issn_l, api_raw_issn FROM journals
    UNION
    SELECT 'catalog_issns', journal_id::VARCHAR, issns FROM db_catalog
    UNION
    SELECT 'response_body', response_id::VARCHAR, body
    FROM metadata_responses
    WHERE http_status = 200
)
SELECT place, row_key, if(document IS NULL, 'invalid', 'wrong_shape') AS reason
FROM (SELECT *, TRY_CAST(raw AS JSON) AS document FROM cells WHERE raw IS NOT NULL)
WHERE CASE place
    WHEN 'journal_crossref' THEN json_type(document, '$.message') = 'OBJECT'
    WHEN 'journal_registry' THEN json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$."@graph"'), 'ARRAY') = 'ARRAY'
    WHEN 'catalog_issns' THEN json_type(document) = 'ARRAY'
    ELSE json_type(document) = 'OBJECT'
END IS NOT TRUE
