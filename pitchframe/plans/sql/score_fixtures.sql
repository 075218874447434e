-- uses: named_fixtures, name_forms, name_records
SELECT fixture_id, coalesce(h.form, 0) AS home_form, coalesce(a.form, 0) AS away_form,
       0.2 * coalesce(ph, 0.45) + 0.65 * home_form + 0.0675 AS raw_home,
       1 - raw_home - (0.2 * coalesce(pa, 0.30) + 0.65 * away_form) AS raw_draw,
       0.2 * coalesce(pa, 0.30) + 0.65 * away_form AS raw_away,
       0.7 * raw_home + 0.3 * 0.45 AS home_win,
       0.7 * raw_draw + 0.3 * 0.25 AS draw,
       0.7 * raw_away + 0.3 * 0.30 AS away_win
FROM named_fixtures f
LEFT JOIN name_records USING (home_name, away_name)
LEFT JOIN name_forms h ON h.name = f.home_name
LEFT JOIN name_forms a ON a.name = f.away_name
