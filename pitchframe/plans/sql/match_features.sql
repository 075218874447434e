-- uses: incremental_match_features, named_matches, latest_team_attributes
SELECT match_id, home_name AS team_long_name_home, away_name AS team_long_name_away, target,
       home_goals_rolling_mean, away_goals_rolling_mean, home_team_form, away_team_form,
       h.build_up_play_speed, a.build_up_play_speed AS build_up_play_speed_away,
       h.build_up_play_passing, a.build_up_play_passing AS build_up_play_passing_away,
       h.chance_creation_passing, a.chance_creation_passing AS chance_creation_passing_away,
       h.chance_creation_shooting, a.chance_creation_shooting AS chance_creation_shooting_away,
       h.defence_pressure, a.defence_pressure AS defence_pressure_away,
       head_to_head_wins, head_to_head_draws,
       home_goals_per_game, home_conceded_per_game, home_win_ratio
FROM incremental_match_features JOIN named_matches m USING (match_id)
LEFT JOIN latest_team_attributes h ON h.team_api_id = m.home
LEFT JOIN latest_team_attributes a ON a.team_api_id = m.away
