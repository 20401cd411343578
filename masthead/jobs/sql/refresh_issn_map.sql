WITH accepted AS (
    SELECT arg_max(verdict, feed_date) = 'accepted' FROM {{validate_registry_snapshots}}
),
layers AS (
    SELECT issn, issn_l, 'manual' AS origin, 1 AS layer FROM manual_map WHERE (FROM accepted)
    UNION ALL
    SELECT issn, issn_l, 'feed', 2 FROM {{newest_feed}} WHERE (FROM accepted)
    UNION ALL
    SELECT issn, issn_l, 'stored', 3 FROM issn_map
)
SELECT issn, issn_l, origin
FROM layers
QUALIFY row_number() OVER (PARTITION BY issn ORDER BY layer) = 1
