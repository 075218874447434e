-- uses: usable_matches
SELECT league_id, period AS season, count(*) AS match_count, avg((hg > ag)::INT) AS home_win,
       avg((hg = ag)::INT) AS draw, avg((hg < ag)::INT) AS away_win, avg(hg + ag) AS goals_per_match
FROM (SELECT *, unnest([season, 'all']) AS period FROM usable_matches WHERE hg + ag IS NOT NULL)
GROUP BY league_id, period
