WITH claims AS {{dump_db_catalog_claims}},
new_map AS (
    SELECT issn, max(issn_l) AS issn_l
    FROM claims
    WHERE issn IS NOT NULL
        AND (SELECT count(*) FROM claims) * 2 >= (SELECT count(*) FROM db_catalog_map)
    GROUP BY issn
)
SELECT * FROM {{synced_journals}}
