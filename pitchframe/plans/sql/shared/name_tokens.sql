-- The tokens of every team and club name.
SELECT DISTINCT name, unnest(regexp_extract_all(
    lower(name).replace('afc', '').replace('fc', '').replace('united', '')
        .replace('city', '').replace('albion', ''),
    '[^&\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS token
FROM (SELECT team_long_name AS name FROM teams
      UNION SELECT team_name FROM league_tables
      UNION SELECT current_club_name FROM players)
