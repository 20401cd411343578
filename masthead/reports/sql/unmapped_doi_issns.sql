WITH mapped AS (
    SELECT DISTINCT doi, issn, issn_map.issn_l
    FROM doi_issns LEFT JOIN issn_map USING (issn)
    WHERE issn IS NOT NULL
),
unlinked AS (SELECT doi, issn FROM mapped WHERE issn_l IS NULL),
winners AS (
    SELECT unlinked.issn, issn_l, count(DISTINCT doi) AS votes
    FROM unlinked JOIN mapped USING (doi)
    WHERE issn_l IS NOT NULL
    GROUP BY unlinked.issn, issn_l
    QUALIFY row_number() OVER (PARTITION BY unlinked.issn ORDER BY votes DESC, issn_l DESC) = 1
)
SELECT issn, count(*) AS doi_count, issn_l AS suggested_issn_l, coalesce(votes, 0) AS votes
FROM unlinked LEFT JOIN winners USING (issn)
GROUP BY ALL
