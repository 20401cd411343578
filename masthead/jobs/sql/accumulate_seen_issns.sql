SELECT issn, false AS is_new FROM seen_issns
UNION ALL
SELECT issn, true FROM {{stream_seen_issns}}
