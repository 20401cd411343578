WITH latest AS (
    SELECT doi, issn
    FROM doi_issns
    QUALIFY deposited_at IS NOT DISTINCT FROM max(deposited_at) OVER (PARTITION BY doi)
),
chosen AS (
    SELECT doi, max(issn_l) AS issn_l, count(DISTINCT issn_l)::INTEGER AS candidates
    FROM latest LEFT JOIN issn_map USING (issn)
    GROUP BY doi
)
SELECT doi, issn_l, candidates, title, publisher FROM chosen LEFT JOIN journals USING (issn_l)
