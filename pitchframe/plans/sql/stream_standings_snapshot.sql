-- uses: pull_entries
SELECT league_id, entry_no, pull_id,
       rank, team_name, points, played, win, draw, lose, goals_diff, form
FROM pull_entries
QUALIFY dense_rank() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, pull_id DESC) = 1
