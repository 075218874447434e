-- uses: match_sides
WITH anywhere AS (
    SELECT match_id, avg(hg) OVER frame AS home_goals_per_game,
           avg(ag) OVER frame AS home_conceded_per_game,
           avg(CASE WHEN hg > ag THEN 3 WHEN hg = ag THEN 1 ELSE 0 END) OVER frame / 3
               AS home_win_ratio
    FROM match_sides
    WINDOW frame AS (PARTITION BY team ORDER BY match_date, match_id ROWS 4 PRECEDING)
    QUALIFY is_home),
labelled AS (
    SELECT *, CASE WHEN hg > ag THEN 'win' WHEN hg = ag THEN 'draw' ELSE 'loss' END AS target,
           CASE target WHEN 'win' THEN 1 WHEN 'draw' THEN 0.5 ELSE 0 END::DOUBLE AS score
    FROM usable_matches)
SELECT match_id, target,
       avg(hg) OVER at_home AS home_goals_rolling_mean,
       avg(ag) OVER on_the_road AS away_goals_rolling_mean,
       avg(score) OVER at_home AS home_team_form,
       avg(1 - score) OVER on_the_road AS away_team_form,
       count(*) FILTER (target = 'win') OVER pair AS head_to_head_wins,
       count(*) FILTER (target = 'draw') OVER pair AS head_to_head_draws,
       home_goals_per_game, home_conceded_per_game, home_win_ratio
FROM labelled JOIN anywhere USING (match_id)
WINDOW at_home AS (PARTITION BY home ORDER BY match_date, match_id ROWS 4 PRECEDING),
       on_the_road AS (PARTITION BY away ORDER BY match_date, match_id ROWS 4 PRECEDING),
       pair AS (PARTITION BY least(home, away), greatest(home, away))
