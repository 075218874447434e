-- The last entry of each alias.
SELECT alias, arg_max(target, alias_id) AS target, max(alias_id) AS alias_id
FROM team_aliases GROUP BY alias
