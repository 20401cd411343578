-- The newest usable response of each journal from each known provider.
SELECT *
FROM metadata_responses
WHERE http_status = 200
    AND provider IN ('crossref', 'issn')
    AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
QUALIFY row_number() OVER (
    PARTITION BY issn_l, provider ORDER BY fetched_at DESC, response_id DESC
) = 1
