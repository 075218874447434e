-- uses: alias_targets
SELECT team_api_id, team_long_name,
       coalesce(arg_max(alias, alias_id), team_long_name) AS current_name
FROM teams LEFT JOIN alias_targets ON target = team_long_name
GROUP BY team_api_id, team_long_name
