-- The stored map with the manual overrides on top.
SELECT issn, issn_l FROM manual_map
UNION ALL
SELECT issn, issn_l FROM issn_map ANTI JOIN manual_map USING (issn)
