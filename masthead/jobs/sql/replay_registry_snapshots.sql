WITH accepted AS (
    SELECT feed_date FROM {{validate_registry_snapshots}} WHERE verdict = 'accepted'
),
layers AS (
    SELECT issn, issn_l, NULL::DATE AS feed_date, 1 AS layer
    FROM manual_map
    WHERE EXISTS (FROM accepted)
    UNION ALL
    SELECT issn, issn_l, feed_date, 2 FROM {{registry_data_lines}} JOIN accepted USING (feed_date)
    UNION ALL
    SELECT issn, issn_l, NULL, 3 FROM issn_map
)
SELECT issn, issn_l, max(feed_date) OVER (PARTITION BY issn) AS last_feed_date
FROM layers
QUALIFY row_number() OVER (PARTITION BY issn ORDER BY layer, feed_date DESC) = 1
