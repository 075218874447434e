-- uses: named_fixtures, named_matches
WITH pairs AS (
    SELECT DISTINCT least(home_name, away_name) AS name_a, greatest(home_name, away_name) AS name_b
    FROM named_fixtures WHERE home_name <> away_name)
SELECT match_id, name_a, name_b,
       (row_number() OVER (PARTITION BY name_a, name_b ORDER BY match_date, match_id))::INT
           AS meeting_no,
       match_date, home_name = name_a AS a_is_home,
       if(a_is_home, hg, ag) AS goals_a, if(a_is_home, ag, hg) AS goals_b
FROM named_matches
JOIN pairs ON name_a = least(home_name, away_name) AND name_b = greatest(home_name, away_name)
