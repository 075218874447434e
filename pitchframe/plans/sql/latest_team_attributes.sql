-- uses: dated_attributes
SELECT team_api_id, max(rated_at) AS last_date,
       arg_max(COLUMNS('^(build|chance|defence)_.*'), (rated_at, attr_id)) AS "\0"
FROM dated_attributes GROUP BY team_api_id
