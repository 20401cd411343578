WITH found AS (
    SELECT issn, count(DISTINCT doi) AS doi_count
    FROM (
        SELECT issn, doi FROM doi_issns
        UNION ALL
        SELECT issn, NULL FROM seen_issns
        UNION ALL
        SELECT issn, NULL FROM issn_map
    )
    WHERE issn IS NOT NULL
    GROUP BY issn
),
judged AS (
    SELECT
        *,
        regexp_replace(replace(issn, 'x', 'X'), '[^0-9X]', '', 'g') AS bare,
        left(bare, -4) || '-' || right(bare, 4) AS respelled,
        list_sum(list_transform(
            string_split(reverse(bare), ''),
            lambda symbol, weight: weight * (strpos('0123456789X', symbol) - 1)
        )) AS total,
        CASE
            WHEN NOT regexp_full_match(bare, '[0-9]{7,9}[0-9X]') THEN 'unreadable'
            WHEN total % 11 = 0 THEN 'format'
            ELSE 'check_character'
        END AS problem,
        if(problem = 'format', respelled, NULL) AS repaired_issn
    FROM found
)
SELECT judged.issn, problem, repaired_issn, issn_l AS repaired_issn_l, doi_count
FROM judged LEFT JOIN issn_map ON issn_map.issn = repaired_issn
WHERE repaired_issn IS DISTINCT FROM judged.issn
