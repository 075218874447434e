SELECT league, team_name,
       CASE WHEN rank IS NOT NULL AND regexp_full_match(form, '[WDL]+')
            THEN ((1 - rank / 20) + (len(regexp_extract_all(form, 'W'))
                                     + len(regexp_extract_all(form, 'D')) / 2) / 5) / 2
            ELSE 0.5 END AS form_factor
FROM league_tables WHERE team_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY league, team_name ORDER BY rank NULLS LAST, form NULLS LAST) = 1
