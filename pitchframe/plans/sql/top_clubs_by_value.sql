-- uses: club_value_stats
SELECT (row_number() OVER (ORDER BY total_value DESC, current_club_name))::INT AS place,
       current_club_name, total_value
FROM club_value_stats QUALIFY place <= 10
