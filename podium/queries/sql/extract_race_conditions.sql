-- The four conditions known before the start, per accepted runner.
-- uses: accepted_runs
SELECT race_id, horse_id, racecourse, field_size, race_class_name,
       gate_number / field_size AS relative_horse_number
FROM accepted_runs
WHERE field_size IS NULL OR field_size > 0
