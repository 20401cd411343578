SELECT issn_l, title, publisher
FROM {{resolved_names}}
WHERE publisher IS NULL OR NOT contains(lower(publisher), 'crossref test')
