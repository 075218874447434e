-- uses: pull_entries
SELECT pull_id, entry_no, league,
       rank, team_name, points, played, win, draw, lose, goals_diff, form,
       instant(e.last_update) AS last_update
FROM pull_entries e
