-- The date, course and race index from which a user picks a scored race.
WITH races AS (
    SELECT race_date, racecourse, race_id,
           try_cast(regexp_extract(race_id, '_([0-9]+)$', 1) AS BIGINT) AS race_number,
           first(race_class_name ORDER BY gate_number NULLS LAST, horse_id) AS race_class_name
    FROM race_predictions
    WHERE racecourse IS NOT NULL
    GROUP BY race_date, racecourse, race_id
)
SELECT *,
       race_date || '｜' || racecourse || '｜' || coalesce(race_number::VARCHAR, '不明') || 'R｜'
           || coalesce(race_class_name, '不明') AS label,
       (row_number() OVER (PARTITION BY race_date, racecourse
                           ORDER BY race_number NULLS LAST, race_id))::INTEGER AS list_position
FROM races
