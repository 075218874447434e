-- uses: known_names
WITH RECURSIVE links AS (
    SELECT alias AS a, target AS b FROM team_aliases UNION SELECT target, alias FROM team_aliases),
reached(name, other) AS (
    SELECT name, name FROM (SELECT name FROM known_names UNION SELECT a FROM links)
    UNION
    SELECT name, b FROM reached JOIN links ON a = other)
SELECT name, min(other) AS cluster_name, count(DISTINCT other) AS name_count,
       count(team_api_id) AS team_id_count
FROM reached LEFT JOIN teams ON team_long_name = other GROUP BY name
