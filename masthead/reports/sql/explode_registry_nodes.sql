-- node_json is the same JSON value as the query's, but its fields may be in another order.
WITH graphs AS (
    SELECT issn_l, json_extract(TRY_CAST(api_raw_issn AS JSON), '$."@graph"[*]') AS nodes
    FROM journals
)
SELECT
    issn_l,
    node_no::INTEGER AS node_no,
    node ->> '$."@id"' AS node_id,
    node_id IS NOT DISTINCT FROM 'resource/ISSN/' || issn_l AS is_own,
    CASE
        WHEN json_type(node, '$.mainTitle') = 'VARCHAR' THEN 'string'
        WHEN json_type(node, '$.mainTitle') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node, '$.mainTitle'))
    END AS title_type,
    node::VARCHAR AS node_json
FROM (SELECT issn_l, generate_subscripts(nodes, 1) AS node_no, unnest(nodes) AS node FROM graphs)
