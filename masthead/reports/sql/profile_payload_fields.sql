WITH objects AS (
    SELECT
        'crossref' AS payload,
        issn_l,
        TRY_CAST(api_raw_crossref AS JSON) -> '$.message' AS content
    FROM journals
    UNION ALL
    SELECT 'registry', issn_l, node_json::JSON FROM {{explode_registry_nodes}}
)
SELECT
    payload,
    field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    count(*) AS occurrences,
    count(DISTINCT issn_l) AS journal_count
FROM objects, LATERAL json_each(content) AS field
WHERE json_type(content) = 'OBJECT'
GROUP BY ALL
