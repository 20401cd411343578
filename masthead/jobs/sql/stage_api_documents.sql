SELECT
    crawl_date,
    listing_id,
    unnest(json_extract_string(record, '$.issns[*]')) AS issn,
    record ->> '$.issn_l' AS issn_l,
    record ->> '$.id' AS catalog_id
FROM (SELECT crawl_date, listing_id, unnest(results) AS record FROM {{api_answers}})
