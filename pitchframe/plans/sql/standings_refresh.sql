-- uses: pull_entries
WITH combined AS (
    SELECT league, rank, team_name, points, played, win, draw, lose, goals_diff, form, last_update
    FROM pull_entries
    QUALIFY dense_rank() OVER (PARTITION BY league ORDER BY fetched_at DESC, pull_id DESC) = 1
    UNION ALL
    SELECT * FROM league_tables ANTI JOIN pull_entries USING (league))
SELECT * REPLACE (nullif(league, '') AS league, nullif(team_name, '') AS team_name,
                  nullif(form, '') AS form, nullif(last_update, '') AS last_update)
FROM combined
