-- uses: resolved_names, table_form_factor, name_forms, name_records
WITH entrants AS (
    SELECT league, team_name, resolved_name, form_factor, coalesce(form, 0) AS form
    FROM table_form_factor JOIN resolved_names r ON r.name = team_name
    LEFT JOIN name_forms f ON f.name = resolved_name
    WHERE resolved_name IS NOT NULL),
games AS (
    SELECT x.league, x.team_name AS host, y.team_name AS visitor,
           least(greatest((0.2 * coalesce(ph, 0.45) + 0.65 * x.form + 0.0675)
                          * (1.1 + x.form_factor) / 2, 0.2), 0.6) AS h,
           least(greatest((0.2 * coalesce(pa, 0.30) + 0.65 * y.form)
                          * (1 + y.form_factor) / 2, 0.15), 0.5) AS a,
           least(greatest(1 - h - a, 0.2), 0.4) AS d, h + d + a AS total
    FROM entrants x JOIN entrants y ON y.league = x.league AND y.team_name <> x.team_name
    LEFT JOIN name_records ON home_name = x.resolved_name AND away_name = y.resolved_name),
chances AS (
    SELECT league, unnest([host, visitor]) AS team_name, unnest([h, a]) / total AS win,
           d / total AS draw, unnest([a, h]) / total AS loss
    FROM games),
expected AS (
    SELECT league, team_name, count(win)::INT AS played, coalesce(sum(win), 0) AS wins,
           coalesce(sum(draw), 0) AS draws, coalesce(sum(loss), 0) AS losses,
           1.681405 * wins + 1.066807 * draws + 0.275689 * losses AS goals_for,
           0.275689 * wins + 1.066807 * draws + 1.681405 * losses AS goals_against,
           3 * wins + draws AS points
    FROM entrants LEFT JOIN chances USING (league, team_name) GROUP BY league, team_name)
SELECT league, team_name,
       (row_number() OVER (PARTITION BY league ORDER BY round(points, 6) DESC,
                           round(goals_for - goals_against, 6) DESC, team_name))::INT AS position,
       played, wins, draws, losses, goals_for, goals_against, points
FROM expected
