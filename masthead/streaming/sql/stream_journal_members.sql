SELECT issn_l, issns, list_from, min(loaded_at) AS first_loaded_at
FROM {{update_journal_members}} JOIN doi_issns USING (issn_l)
WHERE created
GROUP BY issn_l, issns, list_from
