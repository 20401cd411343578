-- Each stage's own statement runs with a table name standing for the previous stage's result.
WITH new_map AS {{refresh_issn_map}},
lists AS (WITH issn_map AS (FROM new_map) FROM {{update_journal_members}}),
listed AS (
    SELECT issn_l, api_raw_crossref, api_raw_issn FROM lists LEFT JOIN journals USING (issn_l)
),
fetched AS (WITH journals AS (FROM listed) FROM {{store_metadata_responses}}),
titled AS (WITH journals AS (FROM fetched) FROM {{resolve_journal_titles}})
SELECT issn_l, lists.issns, titled.title, titled.publisher
FROM titled JOIN lists USING (issn_l)
