WITH refreshed AS {{full_journal_refresh}},
after_api AS (WITH journals AS (FROM refreshed) FROM {{sync_api_catalog}}),
after_db AS (WITH journals AS (FROM after_api) FROM {{sync_db_catalog}})
SELECT
    after_db.* EXCLUDE (action),
    CASE
        WHEN after_db.action <> 'kept' THEN 'db'
        WHEN after_api.action <> 'kept' THEN 'api'
        ELSE 'refresh'
    END AS list_from
FROM after_db LEFT JOIN after_api USING (issn_l)
