SELECT
    issn_map.issn_l,
    make_timestamp(epoch_us(deposited_at))::DATE AS deposit_date,
    count(DISTINCT (doi, deposited_at)) AS deposits
FROM doi_issns LEFT JOIN issn_map USING (issn)
WHERE loaded_at <= deposited_at + INTERVAL 168 HOUR
GROUP BY ALL
