-- Raw odds of each fixture with the form factors of both sides, where known.
-- uses: score_fixtures, table_form_factor
SELECT fixture_id, raw_home, raw_draw, raw_away, h.form_factor AS gh, a.form_factor AS ga
FROM fixtures f JOIN score_fixtures USING (fixture_id)
LEFT JOIN table_form_factor h ON h.league = f.league AND h.team_name = f.home_team
LEFT JOIN table_form_factor a ON a.league = f.league AND a.team_name = f.away_team
