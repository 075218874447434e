-- uses: alias_targets, known_names
WITH tried AS (
    SELECT DISTINCT team_name, coalesce(target, list_reduce(
        [team_name, 'AFC ', 'FC ', '& Hove'],
        lambda rest, lead: CASE WHEN starts_with(rest, lead) THEN replace(rest, lead, '')
                                ELSE rest END)) AS lookup_name
    FROM league_tables LEFT JOIN alias_targets ON alias = team_name WHERE team_name IS NOT NULL),
missed AS (
    SELECT *, left(lower(lookup_name), 4) AS prefix
    FROM tried ANTI JOIN known_names ON name = lookup_name)
SELECT team_name, lookup_name, prefix,
       count(name) AS suggestion_count, min(name) AS first_suggestion
FROM missed LEFT JOIN known_names ON starts_with(lower(name), prefix)
GROUP BY ALL
