WITH layers AS (
    SELECT issn, issn_l, NULL::DATE AS feed_date, 1 AS layer FROM manual_map
    UNION ALL
    SELECT issn, issn_l, feed_date, 2 FROM {{registry_data_lines}} WHERE issn IS NOT NULL
    UNION ALL
    SELECT issn, issn_l, NULL, 3 FROM issn_map
)
SELECT issn, issn_l, max(feed_date) OVER (PARTITION BY issn) AS last_feed_date
FROM layers
QUALIFY row_number() OVER (
    PARTITION BY issn ORDER BY layer, feed_date DESC, issn_l DESC NULLS LAST
) = 1
