WITH keyed AS (
    SELECT 'manual_props' AS dataset, issn_l AS key_value, json_array(title, publisher) AS content
    FROM manual_props
    UNION ALL
    SELECT 'db_catalog', issn, json_array(issns) FROM db_catalog WHERE merge_into_id IS NULL
    UNION ALL
    SELECT 'api_catalog', catalog_id, json_array(issn_l, issns) FROM {{retrieve_api_catalog}}
)
SELECT dataset, key_value, count(*) AS row_count, count(DISTINCT content) AS variant_count
FROM keyed
GROUP BY dataset, key_value
HAVING key_value IS NULL OR count(*) > 1
