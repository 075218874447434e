-- uses: match_sides, dated_attributes
WITH known AS (
    SELECT match_id, is_home,
           arg_max(COLUMNS('^(build|chance|defence)_.*'), (rated_at, attr_id)) AS "\0"
    FROM match_sides LEFT JOIN dated_attributes ON team_api_id = team AND rated_at < match_date
    GROUP BY match_id, is_home)
SELECT match_id,
       h.build_up_play_speed, a.build_up_play_speed AS build_up_play_speed_away,
       h.build_up_play_passing, a.build_up_play_passing AS build_up_play_passing_away,
       h.chance_creation_passing, a.chance_creation_passing AS chance_creation_passing_away,
       h.chance_creation_shooting, a.chance_creation_shooting AS chance_creation_shooting_away,
       h.defence_pressure, a.defence_pressure AS defence_pressure_away
FROM known h JOIN known a USING (match_id) WHERE h.is_home AND NOT a.is_home
