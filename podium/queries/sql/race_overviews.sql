-- The basic facts of every scored race, and how its highest-rated runner finished.
SELECT DISTINCT ON (race_id)
       race_id, try_cast(regexp_extract(race_id, '_([0-9]+)$', 1) AS BIGINT) AS race_number,
       race_date, racecourse, distance_m, surface, track_condition, race_class_name, field_size,
       horse_name AS leader_name, top3_probability AS leader_probability,
       finish_position AS leader_finish
FROM race_predictions
ORDER BY top3_probability DESC, gate_number NULLS LAST, horse_id
