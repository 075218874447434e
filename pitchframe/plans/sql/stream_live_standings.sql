-- uses: season_standings
SELECT * EXCLUDE (position, goal_diff) FROM season_standings WHERE played > 0
