-- Outcome shares per host name and visitor name.
-- uses: named_matches
SELECT home_name, away_name, count(*) AS n, count(*) FILTER (hg > ag) / count(*) AS ph,
       count(*) FILTER (hg = ag) / count(*) AS pd, count(*) FILTER (hg < ag) / count(*) AS pa
FROM named_matches GROUP BY home_name, away_name
