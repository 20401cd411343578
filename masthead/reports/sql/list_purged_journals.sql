SELECT
    issn_l,
    publisher,
    publisher_from,
    count(DISTINCT doi) AS doi_count,
    doi_count > 0 AS comes_back
FROM {{resolved_names}} LEFT JOIN doi_issns USING (issn_l)
WHERE contains(lower(publisher), 'crossref test')
GROUP BY issn_l, publisher, publisher_from
