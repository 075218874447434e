-- uses: match_features
SELECT match_id, (list_position(['draw', 'loss', 'win'], target) - 1)::INT AS label,
       coalesce(CASE WHEN min(COLUMNS('^(home|away|build|chance|defence|head)_.*')) OVER ()
                        < max(COLUMNS('^(home|away|build|chance|defence|head)_.*')) OVER ()
           THEN COLUMNS('^(home|away|build|chance|defence|head)_.*')
                / stddev_pop(COLUMNS('^(home|away|build|chance|defence|head)_.*')) OVER ()
           END, 0) AS "\0"
FROM (
    SELECT match_id, target,
           coalesce(COLUMNS('^(home|away|build|chance|defence|head)_.*')
                    - avg(COLUMNS('^(home|away|build|chance|defence|head)_.*')) OVER (), 0) AS "\0"
    FROM match_features)
