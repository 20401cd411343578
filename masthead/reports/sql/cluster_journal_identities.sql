-- Every identifier passes the least one it has heard of to its neighbors until nothing changes.
WITH RECURSIVE links AS (
    SELECT issn, issn_l FROM issn_map
    UNION ALL
    SELECT issn, issn_l FROM manual_map
    UNION ALL
    SELECT issn, issn_l FROM db_catalog_map
    UNION ALL
    SELECT issn, issn_l FROM api_catalog_map
),
ties AS (
    SELECT DISTINCT unnest([issn, issn_l]) AS a, unnest([issn_l, issn]) AS b
    FROM links
    WHERE issn_l IS NOT NULL
),
identifiers AS (
    SELECT DISTINCT issn
    FROM (SELECT unnest([issn, issn_l]) AS issn FROM links UNION ALL SELECT issn_l FROM journals)
    WHERE issn IS NOT NULL
),
labels (issn, cluster_id) USING KEY (issn) AS (
    SELECT issn, issn FROM identifiers
    UNION ALL
    SELECT ties.b, min(changed.cluster_id)
    FROM labels AS changed
    JOIN ties ON ties.a = changed.issn
    JOIN recurring.labels AS held ON held.issn = ties.b
    WHERE changed.cluster_id < held.cluster_id
    GROUP BY ties.b
)
SELECT
    issn,
    cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(journals.issn_l) OVER (PARTITION BY cluster_id) AS journal_count
FROM labels LEFT JOIN journals ON journals.issn_l = issn
