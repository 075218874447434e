-- uses: earlier_results, attributes_as_of_match
WITH frames AS (
    SELECT match_id,
           avg(gf) FILTER (is_home AND NOT anywhere) AS home_goals_rolling_mean,
           avg(gf) FILTER (NOT is_home AND NOT anywhere) AS away_goals_rolling_mean,
           avg(least(pts, 2) / 2) FILTER (is_home AND NOT anywhere) AS home_team_form,
           avg(least(pts, 2) / 2) FILTER (NOT is_home AND NOT anywhere) AS away_team_form,
           avg(gf) FILTER (is_home AND anywhere) AS home_goals_per_game,
           avg(ga) FILTER (is_home AND anywhere) AS home_conceded_per_game,
           avg(pts) FILTER (is_home AND anywhere) / 3 AS home_win_ratio
    FROM earlier_results GROUP BY match_id),
meetings AS (
    SELECT m.match_id,
           CASE WHEN m.hg > m.ag THEN 'win' WHEN m.hg = m.ag THEN 'draw'
                WHEN m.hg < m.ag THEN 'loss' END AS target,
           count(*) FILTER (e.gf > e.ga) AS head_to_head_wins,
           count(*) FILTER (e.gf = e.ga) AS head_to_head_draws
    FROM usable_matches m LEFT JOIN match_sides e
        ON e.team = m.home AND e.opponent = m.away AND e.match_date < m.match_date
    GROUP BY ALL)
SELECT match_id, target, home_goals_rolling_mean, away_goals_rolling_mean, home_team_form,
       away_team_form, r.* EXCLUDE (match_id), head_to_head_wins, head_to_head_draws,
       home_goals_per_game, home_conceded_per_game, home_win_ratio
FROM meetings JOIN attributes_as_of_match r USING (match_id) LEFT JOIN frames USING (match_id)
