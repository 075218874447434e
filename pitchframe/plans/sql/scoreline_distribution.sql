-- uses: bounded_fixture_odds
-- The figures are areas under the standard normal curve, between whole or half deviations.
WITH winner(goals, chance) AS (
    VALUES (1, 0.5e0), (2, 0.3413447460685429e0), (3, 0.1359051219832779e0),
           (4, 0.0227501319481792e0)),
loser(goals, exactly, at_least) AS (
    VALUES (0, 0.5e0, 1e0), (1, 0.3413447460685429e0, 0.5e0),
           (2, 0.1359051219832779e0, 0.1586552539314571e0), (3, NULL, 0.0227501319481792e0)),
drawn(goals, chance) AS (
    VALUES (0, 0.3085375387259869e0), (1, 0.3829249225480262e0), (2, 0.2417303374571288e0),
           (3, 0.0668072012688581e0)),
scores AS (
    SELECT unnest([w.goals, l.goals]) AS home_goals, unnest([l.goals, w.goals]) AS away_goals,
           chance * if(l.goals = w.goals - 1, at_least, exactly) AS weight
    FROM winner w JOIN loser l ON l.goals < w.goals
    UNION ALL
    SELECT goals, goals, chance FROM drawn)
SELECT fixture_id, home_goals, away_goals, chance * weight AS probability
FROM (SELECT fixture_id, unnest([1, 0, -1]) AS margin, unnest([home_win, draw, away_win]) AS chance
      FROM bounded_fixture_odds)
JOIN scores ON margin = sign(home_goals - away_goals)
