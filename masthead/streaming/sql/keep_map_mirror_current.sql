WITH overridden AS {{overridden_map}},
replayed AS {{replay_registry_snapshots}}
SELECT 'overrides' AS after_job, issn, issn_l FROM overridden
UNION ALL
SELECT 'replay', issn, issn_l FROM (WITH issn_map AS (FROM replayed) FROM {{overridden_map}})
UNION ALL
SELECT 'stream', issn, issn_l FROM {{stream_issn_map_upserts}}
