-- DuckDB lowers a dotted capital I to a plain i, where Unicode keeps the dot as a mark.
WITH lowered AS (
    SELECT *, replace(lower(replace(title, 'İ', 'i' || chr(775))), 'ς', 'σ') AS text FROM journals
)
SELECT
    trim(regexp_replace(text, '[^\p{L}\p{M}\p{N}]+', ' ', 'g'), ' ') AS title_key,
    count(*) AS journal_count,
    list(issn_l ORDER BY issn_l) AS issn_ls,
    count(DISTINCT publisher) AS publisher_count
FROM lowered
WHERE title_key <> ''
GROUP BY title_key
HAVING count(*) > 1
