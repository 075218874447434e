-- uses: pull_entries
WITH sightings AS (
    SELECT * FROM pull_entries WHERE team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, team_name ORDER BY entry_no) = 1),
starts AS (
    SELECT * FROM sightings
    QUALIFY [rank, points, played] IS DISTINCT FROM lag([rank, points, played]) OVER (
        PARTITION BY league_id, team_name ORDER BY fetched_at, pull_id))
SELECT league_id, team_name, (row_number() OVER team)::INT AS version_no, rank, points, played,
       fetched_at AS valid_from, lead(fetched_at) OVER team AS valid_to
FROM starts WINDOW team AS (PARTITION BY league_id, team_name ORDER BY fetched_at, pull_id)
