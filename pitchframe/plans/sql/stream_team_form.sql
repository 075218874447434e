-- uses: match_sides
SELECT team AS team_api_id,
       string_agg(CASE pts WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END, '' ORDER BY i)
           AS form_letters,
       sum(pts / i) / (3 * sum(1 / i)) AS form, max(match_date) AS last_match_date
FROM (SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) AS i
      FROM match_sides)
WHERE i <= 5 GROUP BY team
