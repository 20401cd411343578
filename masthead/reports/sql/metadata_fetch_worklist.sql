WITH candidates AS (
    SELECT issn_l, unnest(['crossref', 'issn']) AS provider
    FROM (SELECT issn_l FROM journals UNION SELECT issn_l FROM doi_issns WHERE issn_l IS NOT NULL)
),
doi_counts AS (SELECT issn_l, count(DISTINCT doi) AS doi_count FROM doi_issns GROUP BY issn_l),
fetches AS (
    SELECT
        issn_l,
        provider,
        count(DISTINCT response_id) AS attempts,
        max(fetched_at) AS last_fetched_at,
        last(http_status ORDER BY fetched_at, response_id) AS last_status
    FROM metadata_responses
    GROUP BY issn_l, provider
)
SELECT
    issn_l,
    provider,
    coalesce(doi_count, 0) AS doi_count,
    coalesce(attempts, 0) AS attempts,
    last_fetched_at,
    last_status
FROM candidates
ANTI JOIN {{usable_responses}} USING (issn_l, provider)
LEFT JOIN journals USING (issn_l)
LEFT JOIN doi_counts USING (issn_l)
LEFT JOIN fetches USING (issn_l, provider)
WHERE if(provider = 'crossref', api_raw_crossref, api_raw_issn) IS NULL
