-- uses: alias_targets, known_names, score_fixtures
WITH tried AS (
    SELECT typed, coalesce(target, typed) AS lookup, left(lower(coalesce(target, list_reduce(
        [typed, 'AFC ', 'FC ', '& Hove'],
        lambda rest, lead: CASE WHEN starts_with(rest, lead) THEN replace(rest, lead, '')
                                ELSE rest END))), 4) AS prefix
    FROM (SELECT DISTINCT unnest([home_team, away_team]) AS typed FROM fixtures)
    LEFT JOIN alias_targets ON alias = typed),
advised AS (
    SELECT typed, lookup, k.name IS NOT NULL AS known, count(s.name) AS n, min(s.name) AS first
    FROM tried LEFT JOIN known_names k ON k.name = lookup
    LEFT JOIN known_names s ON k.name IS NULL AND typed <> '' AND starts_with(lower(s.name), prefix)
    GROUP BY ALL)
SELECT fixture_id,
       h.lookup AS home_lookup, coalesce(h.known, false) AS home_known,
       coalesce(h.n, 0) AS home_suggestion_count, h.first AS home_suggestion,
       a.lookup AS away_lookup, coalesce(a.known, false) AS away_known,
       coalesce(a.n, 0) AS away_suggestion_count, a.first AS away_suggestion,
       home_win, draw, away_win
FROM fixtures JOIN score_fixtures USING (fixture_id)
LEFT JOIN advised h ON h.typed = home_team
LEFT JOIN advised a ON a.typed = away_team
