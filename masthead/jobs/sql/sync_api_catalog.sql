WITH gathered AS {{retrieve_api_catalog}},
new_map AS (
    SELECT issn, max(issn_l) AS issn_l
    FROM (SELECT unnest(issns) AS issn, issn_l FROM gathered)
    WHERE issn IS NOT NULL
        AND (SELECT count(*) FROM gathered) * 2 >= (SELECT count(*) FROM api_catalog_map)
    GROUP BY issn
)
SELECT * FROM {{synced_journals}}
