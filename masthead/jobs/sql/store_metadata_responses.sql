WITH winners AS {{usable_responses}}
SELECT
    issn_l,
    coalesce(crossref.body, api_raw_crossref) AS api_raw_crossref,
    coalesce(registry.body, api_raw_issn) AS api_raw_issn,
    crossref.response_id AS crossref_response_id,
    registry.response_id AS registry_response_id
FROM journals
LEFT JOIN (FROM winners WHERE provider = 'crossref') AS crossref USING (issn_l)
LEFT JOIN (FROM winners WHERE provider = 'issn') AS registry USING (issn_l)
