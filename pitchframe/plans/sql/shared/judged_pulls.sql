-- Each pull once, with its list of entries and whether it is good.
SELECT *, coalesce(status_code = 200 AND json_array_length(entries) > 0, false) AS good
FROM (
    SELECT * EXCLUDE (body), json_extract(CASE WHEN json_valid(body) THEN body END,
                                          '$.response[0].league.standings[0]') AS entries
    FROM (SELECT DISTINCT * FROM standings_pulls))
