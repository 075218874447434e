-- uses: name_tokens, known_names
SELECT token, count(*) AS name_count, min(name) AS first_name
FROM name_tokens SEMI JOIN known_names USING (name) GROUP BY token
