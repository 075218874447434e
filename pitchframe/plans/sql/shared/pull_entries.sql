-- The flat entries of all good pulls.
-- uses: judged_pulls
SELECT pull_id, fetched_at, league_id, league, (place + 1)::INT AS entry_no,
       (entry ->> '$.rank')::INT AS rank, entry ->> '$.team.name' AS team_name,
       (entry ->> '$.points')::INT AS points, (entry ->> '$.all.played')::INT AS played,
       (entry ->> '$.all.win')::INT AS win, (entry ->> '$.all.draw')::INT AS draw,
       (entry ->> '$.all.lose')::INT AS lose, (entry ->> '$.goalsDiff')::INT AS goals_diff,
       entry ->> '$.form' AS form, entry ->> '$.update' AS last_update
FROM (
    SELECT *, unnest(json_extract(entries, '$[*]')) AS entry,
           unnest(range(json_array_length(entries)::BIGINT)) AS place
    FROM judged_pulls WHERE good)
