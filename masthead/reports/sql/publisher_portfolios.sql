WITH holdings AS (
    SELECT
        publisher,
        journals.issn_l,
        issn_map.issn,
        doi,
        count(DISTINCT doi) OVER (PARTITION BY journals.issn_l) AS journal_dois
    FROM journals LEFT JOIN issn_map USING (issn_l) LEFT JOIN doi_issns USING (issn)
)
SELECT
    publisher,
    count(DISTINCT issn_l) AS journal_count,
    count(DISTINCT issn) AS issn_count,
    count(DISTINCT doi) AS doi_count,
    first(issn_l ORDER BY journal_dois DESC, issn_l) AS top_issn_l,
    max(journal_dois) AS top_dois
FROM holdings
GROUP BY publisher
