-- uses: known_names
SELECT name AS team_long_name, row_number() OVER (ORDER BY name) AS catalogue_no FROM known_names
