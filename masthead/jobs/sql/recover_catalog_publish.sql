WITH passes AS (
    SELECT count(*) * 2 >= (SELECT count(*) FROM db_catalog_map) FROM {{dump_db_catalog_claims}}
),
versions AS (
    SELECT false AS is_new, 'db_catalog_map' AS table_name, issn_l, [issn] AS issns
    FROM db_catalog_map
    UNION ALL
    SELECT false, 'journals', issn_l, issns FROM journals
    UNION ALL
    SELECT true, 'db_catalog_map', issn_l, [issn] FROM db_catalog_map WHERE NOT (FROM passes)
    UNION ALL
    SELECT true, 'db_catalog_map', issn_l, [issn]
    FROM {{replace_db_catalog_map}}
    WHERE outcome <> 'removed' AND (FROM passes)
    UNION ALL
    SELECT true, 'journals', issn_l, issns FROM {{sync_db_catalog}}
),
looks (moment, is_new, table_name) AS (
    SELECT *, unnest(['db_catalog_map', 'journals'])
    FROM (VALUES ('before', false), ('after_stop', false), ('after_retry', true))
)
SELECT
    moment,
    table_name,
    count(versions.table_name) AS row_count,
    count(DISTINCT issn_l) AS issn_l_count,
    list_unique(flatten(list(issns)))::BIGINT AS issn_count
FROM looks LEFT JOIN versions USING (is_new, table_name)
GROUP BY moment, table_name
