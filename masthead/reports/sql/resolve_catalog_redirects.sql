-- Chains are walked backward from their ends, so rows that are never reached are cycles.
WITH RECURSIVE reached AS (
    SELECT
        journal_id,
        if(merge_into_id IS NULL, 'live', 'dangling') AS status,
        if(merge_into_id IS NULL, journal_id, NULL) AS final_journal_id,
        if(merge_into_id IS NULL, issn, NULL) AS final_issn_l,
        if(merge_into_id IS NULL, 0, NULL) AS hops
    FROM db_catalog
    WHERE merge_into_id IS NULL OR merge_into_id NOT IN (SELECT journal_id FROM db_catalog)
    UNION ALL
    SELECT
        db_catalog.journal_id,
        if(status = 'dangling', status, 'merged'),
        final_journal_id,
        final_issn_l,
        hops + 1
    FROM reached JOIN db_catalog ON merge_into_id = reached.journal_id
)
SELECT journal_id, coalesce(status, 'cycle') AS status, final_journal_id, final_issn_l, hops
FROM db_catalog LEFT JOIN reached USING (journal_id)
