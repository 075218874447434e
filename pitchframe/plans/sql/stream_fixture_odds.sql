-- uses: score_fixtures
SELECT fixture_id, requested_at, home_win, draw, away_win
FROM fixtures JOIN score_fixtures USING (fixture_id)
