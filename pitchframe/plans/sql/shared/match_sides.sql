-- Every usable match from the host's and the visitor's side.
-- uses: usable_matches
SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts,
       gf IS NOT NULL AND ga IS NOT NULL AS scored
FROM (
    SELECT *, true AS is_home, home AS team, away AS opponent, hg AS gf, ag AS ga
    FROM usable_matches
    UNION ALL
    SELECT *, false, away, home, ag, hg FROM usable_matches)
