SELECT
    issn,
    list_sort(list_distinct(list(journal_id))) AS journal_ids,
    list_sort(list_distinct(list(issn_l))) AS issn_ls,
    max(journal_id) AS chosen_journal_id,
    max(issn_l) AS chosen_issn_l,
    last(issn_l ORDER BY journal_id) IS DISTINCT FROM max(issn_l) AS mixed
FROM {{dump_db_catalog_claims}}
WHERE issn IS NOT NULL
GROUP BY issn
HAVING count(DISTINCT journal_id) > 1
