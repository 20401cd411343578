WITH accepted AS (
    SELECT
        feed_date,
        lag(feed_date) OVER (ORDER BY feed_date) AS date_before,
        lead(feed_date) OVER (ORDER BY feed_date) AS date_after
    FROM {{validate_registry_snapshots}}
    WHERE verdict = 'accepted'
),
steps AS (
    SELECT
        *,
        coalesce(lag(feed_date) OVER by_date = date_before, false)
            AND lag(issn_l) OVER by_date IS NOT DISTINCT FROM issn_l AS continues
    FROM {{registry_data_lines}} JOIN accepted USING (feed_date)
    WINDOW by_date AS (PARTITION BY issn ORDER BY feed_date)
),
periods AS (
    SELECT
        *,
        max(feed_date) FILTER (NOT continues)
            OVER (PARTITION BY issn ORDER BY feed_date) AS valid_from
    FROM steps
)
SELECT
    issn,
    valid_from,
    issn_l,
    last(date_after ORDER BY feed_date) AS valid_to,
    count(*)::INTEGER AS snapshots
FROM periods
GROUP BY issn, valid_from, issn_l
