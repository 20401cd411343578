SELECT issn FROM doi_issns WHERE issn IS NOT NULL
EXCEPT
SELECT issn FROM seen_issns
