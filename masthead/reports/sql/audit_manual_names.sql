WITH curated AS (
    SELECT
        issn_l,
        unnest(['title', 'publisher']) AS field_name,
        unnest([max(title), max(publisher)]) AS manual_value
    FROM manual_props
    GROUP BY issn_l
),
no_props AS (FROM manual_props LIMIT 0),
offered AS (WITH manual_props AS (FROM no_props) FROM {{resolved_names}})
SELECT
    curated.*,
    if(field_name = 'title', offered.title, offered.publisher) AS payload_value,
    CASE
        WHEN offered.issn_l IS NULL THEN 'no_journal'
        WHEN payload_value IS NULL THEN 'fills'
        WHEN payload_value = manual_value THEN 'redundant'
        ELSE 'overrides'
    END AS effect
FROM curated LEFT JOIN offered USING (issn_l)
WHERE manual_value IS NOT NULL
