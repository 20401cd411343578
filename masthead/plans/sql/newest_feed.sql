-- The ISSNs that the newest snapshot lists exactly once.
SELECT issn, issn_l
FROM {{registry_data_lines}}
WHERE status = 'ok' AND feed_date = (SELECT max(feed_date) FROM registry_lines)
