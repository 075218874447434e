SELECT league, count(*) AS row_count,
       count(DISTINCT team_name) FILTER (listings > 1) AS repeated_teams,
       count(*) FILTER ((points = 3 * win::BIGINT + draw) IS NOT TRUE) AS bad_points,
       count(*) FILTER ((played = win::BIGINT + draw + lose) IS NOT TRUE) AS bad_played,
       count(*) FILTER (regexp_full_match(form, '[WDL]{0,5}') IS NOT TRUE) AS bad_form,
       coalesce(sum(goals_diff), 0)::BIGINT AS goals_diff_sum,
       repeated_teams + bad_points + bad_played + bad_form = 0 AND goals_diff_sum = 0 AS valid
FROM (SELECT *, count(*) OVER (PARTITION BY league, team_name) AS listings FROM league_tables)
GROUP BY league
