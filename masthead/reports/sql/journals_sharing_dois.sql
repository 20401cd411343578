WITH memberships AS (
    SELECT *, count(*) OVER (PARTITION BY issn_l) AS dois
    FROM (SELECT DISTINCT doi, issn_map.issn_l FROM doi_issns JOIN issn_map USING (issn))
)
SELECT
    a.issn_l AS issn_l_a,
    b.issn_l AS issn_l_b,
    count(*) AS shared_dois,
    a.dois AS dois_a,
    b.dois AS dois_b,
    count(*) / least(a.dois, b.dois) AS overlap
FROM memberships AS a JOIN memberships AS b ON a.doi = b.doi AND a.issn_l < b.issn_l
GROUP BY a.issn_l, b.issn_l, a.dois, b.dois
