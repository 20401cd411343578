SELECT
    issn_l,
    trim(document ->> '$.message.title', ' ') AS title,
    trim(document ->> '$.message.publisher', ' ') AS publisher
FROM (SELECT issn_l, TRY_CAST(api_raw_crossref AS JSON) AS document FROM journals)
