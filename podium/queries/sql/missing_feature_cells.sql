-- The feature values that preparation will have to fill.
WITH features AS (
    SELECT feature, count(*) AS cells, count(*) - count(x) AS missing
    FROM (SELECT COLUMNS(* EXCLUDE (race_id, race_date, horse_id, horse_name, jockey_id,
                                    finish_position))::VARCHAR
          FROM runner_features)
         UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
    GROUP BY feature
)
SELECT coalesce(feature, 'all') AS feature,
       sum(cells)::BIGINT AS cell_count, sum(missing)::BIGINT AS missing_count,
       sum(missing) / sum(cells) AS missing_rate, bool_and(missing < cells) AS trainable
FROM features
GROUP BY ROLLUP (features.feature)
