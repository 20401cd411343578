WITH rebuilt AS (
    SELECT issn, max(issn_l) AS issn_l, max(journal_id) AS journal_id
    FROM {{dump_db_catalog_claims}}
    WHERE issn IS NOT NULL
    GROUP BY issn
)
SELECT
    issn,
    rebuilt.issn_l,
    rebuilt.journal_id,
    previous.issn_l AS old_issn_l,
    previous.journal_id AS old_journal_id,
    CASE
        WHEN previous.issn IS NULL THEN 'added'
        WHEN rebuilt.issn IS NULL THEN 'removed'
        WHEN rebuilt.issn_l IS NOT DISTINCT FROM previous.issn_l
            AND rebuilt.journal_id IS NOT DISTINCT FROM previous.journal_id THEN 'same'
        ELSE 'changed'
    END AS outcome
FROM rebuilt FULL JOIN db_catalog_map AS previous USING (issn)
