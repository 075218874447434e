-- uses: alias_targets, known_names
WITH RECURSIVE moves AS (SELECT alias, target FROM alias_targets WHERE alias <> target),
reached(origin, name) AS (
    SELECT alias, alias FROM alias_targets
    UNION
    SELECT origin, target FROM reached JOIN moves ON alias = name),
ends AS (
    SELECT origin, max(name) FILTER (alias IS NULL) AS final_name, count(*) - 1 AS steps
    FROM reached LEFT JOIN moves ON alias = name GROUP BY origin)
SELECT origin AS alias, final_name, CASE WHEN final_name IS NOT NULL THEN steps::INT END AS hops,
       final_name IS NULL AS cyclic, name IS NOT NULL AS in_catalogue
FROM ends LEFT JOIN known_names ON name = final_name
