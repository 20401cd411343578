WITH own AS (
    SELECT
        issn_l,
        list_transform([node_json -> '$.mainTitle', node_json -> '$.name'], lambda field: if(
            json_type(field) = 'ARRAY', field ->> '$[0]', trim(field::VARCHAR, '"')
        )) AS labels
    FROM {{explode_registry_nodes}}
    WHERE is_own
)
SELECT
    issn_l,
    min(labels[1]) AS main_title,
    min(labels[2]) AS name,
    coalesce(main_title, name) AS title
FROM own
GROUP BY issn_l
