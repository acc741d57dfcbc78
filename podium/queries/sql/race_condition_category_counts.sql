-- The feed's runners per racecourse and per race class.
-- uses: extract_race_conditions
SELECT feature, coalesce(x, '<missing>') AS category, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM extract_race_conditions) AS rate
FROM extract_race_conditions UNPIVOT INCLUDE NULLS (x FOR feature IN (racecourse, race_class_name))
GROUP BY feature, category
