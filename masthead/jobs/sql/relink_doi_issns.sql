SELECT
    doi,
    doi_issns.issn,
    if(links.issn IS NULL, doi_issns.issn_l, links.issn_l) AS issn_l,
    deposited_at,
    loaded_at,
    links.issn IS NOT NULL AND links.issn_l IS DISTINCT FROM doi_issns.issn_l AS changed
FROM doi_issns LEFT JOIN {{overridden_map}} AS links ON links.issn = doi_issns.issn
