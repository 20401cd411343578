WITH flows AS (
    SELECT
        issn_map.issn_l AS old_issn_l,
        feed.issn_l AS new_issn_l,
        count(*) AS issn_count,
        count(*) OVER (PARTITION BY issn_map.issn_l) > 1 AS divides,
        count(*) OVER (PARTITION BY feed.issn_l) > 1 AS gathers
    FROM issn_map JOIN {{newest_feed}} AS feed USING (issn)
    WHERE issn_map.issn_l IS NOT NULL AND feed.issn_l IS NOT NULL
    GROUP BY issn_map.issn_l, feed.issn_l
)
SELECT
    old_issn_l,
    new_issn_l,
    issn_count,
    if(divides, if(gathers, 'reshuffle', 'split'), if(gathers, 'merge', 'rename')) AS kind
FROM flows
WHERE old_issn_l <> new_issn_l
